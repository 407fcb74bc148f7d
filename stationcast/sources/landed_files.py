"""Which export files a line table holds, and which of them changed.

The line table is stored as many Parquet files, and each holds lines of one or
more export files.  A digest of every export file's lines is put together from
one digest per Parquet file.  Only Parquet files that are new since the last
time are read for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.sliced_table import SlicedTable
from stationcast.tables import output_path, table_files, table_path, table_signature


class LandedFiles:
    """The export files in the line table of ``base_dir`` as it is now."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.path = table_path(base_dir, "export_lines")
        self.signature = table_signature(spark, self.path)
        self.digests = SlicedTable(spark, output_path(spark, base_dir, "landed-files"))

    def _stored_in(self) -> DataFrame:
        """One row per Parquet file and export file with lines in it: ``slice``, ``file_path``, ``digest``, ``lines``."""

        def stored_files() -> DataFrame:
            rows = [(path, f"{size}-{changed}") for path, size, changed in table_files(self.spark, self.path)]
            return self.spark.createDataFrame(rows, "slice string, version string")

        def digest(changed: DataFrame) -> DataFrame:
            lines = self.spark.read.parquet(*(row.slice for row in changed.collect()))
            return lines.groupBy(F.col("_metadata.file_path").alias("slice"), "file_path").agg(
                F.bit_xor(F.xxhash64("line_no", "raw")).alias("digest"), F.count("*").alias("lines")
            )

        return self.digests.read(self.digests.update(self.signature, stored_files, digest))

    def versions(self) -> DataFrame:
        """``slice`` (the export file's path) and ``version``, which changes with its lines."""
        found = self._stored_in().groupBy(F.col("file_path").alias("slice"))
        return found.agg(F.concat_ws("-", F.sum("lines"), F.hex(F.bit_xor("digest"))).alias("version"))

    def lines_of(self, files: DataFrame) -> DataFrame:
        """The lines of some export files (``slice``), read only from Parquet files that hold any."""
        files = files.select(F.col("slice").alias("file_path"))
        held = self._stored_in().join(files, "file_path", "left_semi").select("slice").distinct().collect()
        lines = self.spark.read.parquet(*(row.slice for row in held) if held else (self.path,))
        return lines.join(files, "file_path", "left_semi")
