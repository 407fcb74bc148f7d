"""Reading station export files from storage into the line table, and writing them.

Each export file is one station-month (tens of kilobytes), so a file is the
unit of parallelism: ``binaryFile`` gives one row per file, the bytes are
split on line feeds and exploded with their 1-based line numbers.  The
result has the line-table shape (``file_path, line_no, raw``) that the
ingest jobs read, so files on disk and the stored line table share one
parsing path.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.text import EXPORT_ENCODING
from stationcast.sources.exports import FileLayout, raw_station_table


def read_export_files(spark: SparkSession, paths: str | list[str], root: str) -> DataFrame:
    """Lines of every export file under ``paths``, with paths relative to ``root``.

    ``root`` is the folder that holds ``exports/<code>/...``, so that the
    relative path carries the station code in its second segment.  Bytes
    stay undecoded (ISO-8859-1 is decoded by the ingest); a trailing line
    feed does not make an extra empty line.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    prefix = urlparse(root).path.rstrip("/") + "/"
    rel = F.substring_index(F.col("path"), prefix, -1)
    # ISO-8859-1 maps every byte to one character, so splitting the text and
    # encoding each line again gives back exactly the line's bytes.
    decoded = files.select(rel.alias("file_path"), F.decode(F.col("content"), "ISO-8859-1").alias("_text"))
    t = F.col("_text")
    body = F.when(t.endswith("\n"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)
    lines = decoded.select(
        "file_path",
        F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n")).alias("lines"),
    ).select("file_path", F.posexplode("lines").alias("pos", "line"))
    return lines.select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.encode(F.col("line"), "ISO-8859-1").alias("raw"),
    )


def read_station_csv(
    spark: SparkSession, paths: str | list[str], root: str,
    skip_lines: int = 8, sep: str = ";", encoding: str = EXPORT_ENCODING,
) -> DataFrame:
    """Export files under ``paths`` as the wide raw station table.

    The first ``skip_lines`` lines are skipped, the next one of each file is its
    header and every later non-blank line is a row; fields are bound by header name per
    file, so files with different column orders read correctly.  Feed the
    result to ``stationcast.operators.cleaning.prepare_observations``.
    """
    return raw_station_table(read_export_files(spark, paths, root), FileLayout(skip_lines, sep, encoding))


def write_export_files(lines: DataFrame, root: str) -> None:
    """Write lines (``file_path``, ``line_no``, ``text``) as one text file per path below the new folder ``root``.

    A file is written by one task in the order of its lines.  Spark names the
    files that it writes, so each is then moved to its own path.
    """
    spark = lines.sparkSession
    parts = f"{root.rstrip('/')}/parts"
    ordered = lines.repartition("file_path").sortWithinPartitions("file_path", "line_no").select("file_path", "text")
    as_written = {"sep": "\x01", "quote": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    ordered.write.partitionBy("file_path").options(encoding=EXPORT_ENCODING, **as_written).csv(parts)
    written = spark.read.format("binaryFile").option("basePath", parts).load(parts).select("path", "file_path")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for row in written.toLocalIterator():
        target = hadoop.Path(f"{root.rstrip('/')}/{row.file_path}")
        fs.mkdirs(target.getParent())
        if not fs.rename(hadoop.Path(row.path), target):
            raise OSError(f"could not move an export file to {target}")
