"""The current-observation table: one row per station and hour.

Files are ranked by their first arrival in the delivery log, later first, so
a correction delivered after its month replaces the original readings.
Files never delivered rank last; ties go to the greater path, then the
smaller line number.  The choice is a maximum over a total order, which makes
the merge idempotent and independent of the order or grouping of inputs:
merging a new batch into an existing table gives the same result as one run
over everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, join_dimension

KEY = ("station_code", "obs_time")
PAYLOAD = ("temperature", "precipitation", "pressure", "humidity", "hour", "month", "file_path", "line_no")
CURRENT_COLUMNS = (*KEY, *PAYLOAD)


def file_first_arrival(file_deliveries: DataFrame) -> DataFrame:
    """``file_path, first_received``: the earliest delivery of each file (resends do not count)."""
    return file_deliveries.groupBy("file_path").agg(F.min("received_at").alias("first_received"))


def with_file_rank(observations: DataFrame, first_arrival: DataFrame,
                   max_broadcast_files: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach ``first_received`` (null when the file was never delivered) to each observation."""
    return join_dimension(observations, first_arrival, "file_path", "left", max_broadcast_files)


def _preference() -> Column:
    """Sort key whose maximum is the row to keep."""
    first = F.col("first_received")
    return F.struct(
        first.isNotNull().alias("delivered"),
        first.alias("first_received"),
        F.col("file_path").alias("file_path"),
        (-F.col("line_no")).alias("neg_line_no"),
    )


def pick_current(ranked: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row per ``key``, by default station and hour: the best-ranked candidate.

    ``ranked`` holds candidate rows with ``first_received``.  The choice is
    an aggregation (maximum of a total order), so candidates for the same
    station and hour are combined inside each task before the shuffle: even
    an hour repeated across a third of all rows reaches the reducer as one
    row per task.  Preference: delivered files first, later first arrival
    first, then the greater path, then the smaller line number.
    """
    row = F.struct(*[F.col(c) for c in PAYLOAD], F.col("first_received"))
    best = ranked.groupBy(*key).agg(F.max_by(row, _preference()).alias("best"))
    return best.select(*key, *[F.col(f"best.{c}").alias(c) for c in PAYLOAD], F.col("best.first_received"))


def current_observations(observations: DataFrame, file_deliveries: DataFrame) -> DataFrame:
    """Merge all ingested files into the current row per station and hour."""
    ranked = with_file_rank(observations, file_first_arrival(file_deliveries))
    return pick_current(ranked).select(*CURRENT_COLUMNS)


class CurrentTable:
    """The written current-observation table, kept as append-only layers.

    A merge appends one layer holding only the new candidate rows (with
    their file's ``first_received``), so a micro-batch costs what it adds,
    not the size of the table.  Reading picks the best row per station and
    hour over the layers since the latest base; ``compact`` writes that pick
    as a new base layer.  A layer counts once Spark has committed it
    (``_SUCCESS``), so a stopped write is ignored, and nothing is deleted.
    Because the pick is a maximum over a total order, appending the same
    rows again, or in another order, reads back the same table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs_glob(self, pattern: str):
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
        return fs, fs.globStatus(p) or []

    def _layer_numbers(self, marker: str | None) -> list[int]:
        _, found = self._fs_glob(f"layer=*/{marker}" if marker else "layer=*")
        dirs = [st.getPath().getParent() if marker else st.getPath() for st in found]
        return sorted(int(d.getName().split("=", 1)[1]) for d in dirs)

    def _layer_path(self, n: int) -> str:
        return f"{self.path}/layer={n:06d}"

    def _write_layer(self, rows: DataFrame) -> int:
        # A stopped write may have left an uncommitted folder; never reuse its number.
        n = max(self._layer_numbers(None), default=0) + 1
        rows.select(*CURRENT_COLUMNS, "first_received").write.mode("errorifexists").parquet(self._layer_path(n))
        return n

    def candidates(self) -> DataFrame | None:
        committed = self._layer_numbers("_SUCCESS")
        if not committed:
            return None
        bases = self._layer_numbers("_BASE")
        start = bases[-1] if bases else committed[0]
        paths = [self._layer_path(n) for n in committed if n >= start]
        return self.spark.read.parquet(*paths)

    def read(self) -> DataFrame | None:
        cand = self.candidates()
        return None if cand is None else pick_current(cand).select(*CURRENT_COLUMNS)

    def append(self, ranked: DataFrame) -> None:
        """Add candidate rows (observations with ``first_received``) as a new layer."""
        self._write_layer(ranked)

    def _write_base(self, picked: DataFrame) -> None:
        n = self._write_layer(picked)
        fs, _ = self._fs_glob("")
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._layer_path(n)}/_BASE")
        fs.create(marker, True).close()

    def compact(self) -> None:
        """Write the current pick as a new base layer; later reads start from it."""
        cand = self.candidates()
        if cand is not None:
            self._write_base(pick_current(cand))

    def merge(self, ranked: DataFrame) -> DataFrame:
        """Fold new candidates and the current layers into one new base layer; return the table.

        The batch form of ``append`` followed by ``compact``, with one write.
        """
        cand = self.candidates()
        rows = ranked.select(*CURRENT_COLUMNS, "first_received")
        if cand is not None:
            rows = cand.unionByName(rows)
        self._write_base(pick_current(rows))
        return self.read()
