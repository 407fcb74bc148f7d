"""Written tables that are kept up to date slice by slice.

A slice is the unit that changes as a whole, such as an export file or a
station's month.  Each has a version, a digest of what it is made from.  An
update builds only slices whose version is new, writes their rows as one more
batch, and lists in a manifest which batch holds which slice.  Rows of slices
that changed or went away stay in their old batch and are skipped on reading.
Nothing is ever replaced or deleted, so an update that stops halfway leaves the
table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.tables import committed_folders, store_table

MANIFEST = "slice string, version string, batch string, live boolean"
#: With so many batches, an update writes all rows anew as one.
MOST_BATCHES = 40


@lru_cache(maxsize=1_000)
def _batches(spark: SparkSession, manifest: str) -> tuple[list[str], bool]:
    """The batches with live slices, and whether any of them holds others too."""
    found = spark.read.schema(MANIFEST).parquet(manifest).groupBy("batch").agg(
        F.max("live").alias("live"), (~F.min("live")).alias("stale")
    ).filter("live").collect()
    return sorted(row.batch for row in found), any(row.stale for row in found)


class SlicedTable:
    """The table below ``root``; all executors must see that folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def update(self, tag: str, wanted: Callable[[], DataFrame], build: Callable[[DataFrame], DataFrame], by: tuple[str, ...] = ()) -> str:
        """Bring the table to the state that ``tag`` names, and return its manifest.

        ``wanted`` gives the slices (``slice``, ``version``) that the table
        shall hold, and ``build`` the rows of those that it is given, with
        their ``slice``.  A state reached before is taken up again without
        either.  Batches are partitioned by the columns ``by``.
        """
        if known := committed_folders(self.spark, f"{self.root}/manifest/tag={tag}/*"):
            return known[-1]
        earlier = committed_folders(self.spark, f"{self.root}/manifest/tag=*/*")
        before = self.spark.read.schema(MANIFEST).parquet(earlier[-1]) if earlier else self.spark.createDataFrame([], MANIFEST)
        slices, live = store_table(wanted().select("slice", "version"), "slices"), before.filter("live")
        kept = slices.join(live, ["slice", "version"]).select("slice", "version", "batch")
        changed = store_table(slices.join(live, ["slice", "version"], "left_anti"), "changed-slices")
        batch = F.lit(name := f"b-{uuid.uuid4().hex[:16]}")
        rows = None if earlier and changed.isEmpty() else build(changed)
        if earlier and len(_batches(self.spark, earlier[-1])[0]) >= MOST_BATCHES:
            old = self.read(earlier[-1]).join(kept.select("slice"), "slice", "left_semi")
            rows, kept = old if rows is None else old.unionByName(rows), kept.withColumn("batch", batch)
        if rows is not None:
            rows.write.partitionBy(*by).parquet(f"{self.root}/batch={name}")
        now = kept.unionByName(changed.withColumn("batch", batch))
        stale = before.join(kept, ["slice", "batch"], "left_anti").withColumn("live", F.lit(False))
        path = f"{self.root}/manifest/tag={tag}/{uuid.uuid4().hex[:16]}"
        now.withColumn("live", F.lit(True)).unionByName(stale).write.parquet(path)
        return committed_folders(self.spark, path)[0]

    def slices(self, manifest: str) -> DataFrame:
        """The slices of a state with their versions."""
        return self.spark.read.schema(MANIFEST).parquet(manifest).filter("live").select("slice", "version")

    def read(self, manifest: str) -> DataFrame:
        """The rows of all slices of a state, with their ``slice``."""
        batches, stale = _batches(self.spark, manifest)
        if not batches:  # all slices are gone; any batch has the columns
            return self._rows(committed_folders(self.spark, f"{self.root}/batch=*")[:1]).limit(0).drop("batch")
        rows = self._rows([f"{self.root}/batch={name}" for name in batches])
        if stale:
            gone = self.spark.read.schema(MANIFEST).parquet(manifest).filter("NOT live").select("slice", "batch")
            rows = rows.join(gone, ["slice", "batch"], "left_anti")
        return rows.drop("batch")

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", self.root).parquet(*folders)
