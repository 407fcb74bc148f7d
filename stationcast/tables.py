"""Locating input tables and the shared work folder.

Input tables are Parquet files named ``<table>.parquet`` inside a base
folder given by the caller.  Jobs that must write (model files, merged
tables, stream checkpoints) write below the session's
``spark.checkpoint.dir``, which on a cluster must name a shared file system.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationcast import __version__

TABLES = ("stations", "export_lines", "file_deliveries", "condition_requests")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, models and stream checkpoints.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh temporary folder of its own; on a cluster the
    setting is required, since executors on other machines must see it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")
    root = tempfile.mkdtemp(prefix="stationcast-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def dataset_tag(base_dir: str) -> str:
    """A short stable name for an input folder, used to keep outputs of different inputs apart."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A path below the work folder for outputs derived from ``base_dir``.

    Outputs are kept apart per library version, so stored tables written by
    an older version (whose parsing may differ) are never read back.
    """
    return "/".join([work_root(spark), f"stationcast-{__version__}", dataset_tag(base_dir), *parts])


def fresh_output_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A new, unused folder for one run's output, so no earlier output is ever replaced."""
    return output_path(spark, base_dir, *parts, f"run-{uuid.uuid4().hex[:16]}")


def table_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Location, size and modification time of every file under ``path`` that holds rows."""
    sc = spark.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(path)
    found = []
    it = root.getFileSystem(sc._jsc.hadoopConfiguration()).listFiles(root, True)
    while it.hasNext():
        st = it.next()
        if not st.getPath().getName().startswith(("_", ".")):
            found.append((st.getPath().toUri().toString(), st.getLen(), st.getModificationTime()))
    return sorted(found)


def table_signature(spark: SparkSession, path: str) -> str:
    """A digest of every file under ``path`` with its size and modification time."""
    entries = "\n".join(f"{name}|{size}|{changed}" for name, size, changed in table_files(spark, path))
    return hashlib.sha1(entries.encode("utf-8")).hexdigest()[:20]


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write has finished, oldest first."""
    sc = spark.sparkContext
    marks = sc._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(marks) or []
    return [path for _, path in sorted((st.getModificationTime(), st.getPath().getParent().toString()) for st in found)]


def store_table(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to a new folder of the shared work folder and read it back.

    Later steps, and tasks repeated after an executor is lost, read the table
    instead of computing it again.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/stationcast-{__version__}/steps/{label}-{uuid.uuid4().hex[:16]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_once(
    spark: SparkSession,
    base_dir: str,
    label: str,
    inputs: tuple[str, ...],
    build: Callable[[], DataFrame],
    partition_by: tuple[str, ...] = (),
) -> str:
    """Folder of ``build()`` written once per version of the ``inputs`` tables.

    The version is a signature of the input tables' file listings.  A
    committed attempt (Spark wrote ``_SUCCESS``) is reused; otherwise the
    table is built and written to a new attempt folder, so a stopped write
    is never read and nothing is replaced.
    """
    signature = "-".join(table_signature(spark, table_path(base_dir, t)) for t in inputs)
    root = output_path(spark, base_dir, label, hashlib.sha1(signature.encode("utf-8")).hexdigest()[:20])
    sc = spark.sparkContext
    if committed := committed_folders(spark, f"{root}/attempt=*"):
        return committed[0]
    target = f"{root}/attempt={uuid.uuid4().hex[:12]}"
    build().write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    path = sc._jvm.org.apache.hadoop.fs.Path(target)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()
