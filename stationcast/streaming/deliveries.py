"""Continuous ingest of export files as their deliveries arrive.

The delivery log is read as a stream in ``received_at`` order.  Each
micro-batch takes the newly delivered files, pulls their lines from the line
table (a semi-join on the batch's few file paths), parses them exactly as
the batch ingest does and merges the observations into the versioned
current-observation table.  Files already ingested are skipped; rejected lines
and deliveries of files with no lines are written to their own tables.  Every
later batch looks for the missing files again, so one that lands after its
delivery is ingested then.

A batch names its files to the scans as an ``IN`` filter, so a line table
clustered by file skips all other row groups instead of being read whole.
Every step of a batch is idempotent: the merge is a maximum over a total
order and the side tables are per-epoch, so a batch replayed after a stop
changes nothing and a restarted query neither loses nor repeats work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationcast.operators.ingest import parse_exports
from stationcast.operators.joins import broadcast_if_small
from stationcast.operators.merge import CURRENT_COLUMNS, CurrentTable
from stationcast.sources.exports import OBSERVATION_COLUMNS
from stationcast.streaming.sinks import EpochTable

INGESTED_SCHEMA = "file_path string, first_received timestamp_ntz"

# A micro-batch names at most this many files as a pushed-down IN filter;
# larger batches fall back to a semi-join.
MAX_LISTED_FILES = 10_000
UNLANDED_SCHEMA = "delivery_id bigint, file_path string, station_code string, received_at timestamp_ntz"
REJECT_SCHEMA = "file_path string, line_no int, reason string, raw_text string"


class DeliveryIngest:
    """The tables one delivery-ingest query maintains below ``root``.

    ``export_lines`` is called in each batch to read the line table as it is then.
    """

    def __init__(self, spark: SparkSession, export_lines: Callable[[], DataFrame], root: str, compact_every: int = 20):
        self.spark = spark
        self.compact_every = compact_every
        self.export_lines = export_lines
        self.root = root.rstrip("/")
        self.current = CurrentTable(spark, f"{self.root}/current")
        self.ingested = EpochTable(spark, f"{self.root}/ingested_files")
        self.unlanded = EpochTable(spark, f"{self.root}/unlanded_deliveries")
        self.rejects = EpochTable(spark, f"{self.root}/rejected_lines")

    def _restrict(self, table: DataFrame, paths: list[str] | None, files: DataFrame) -> DataFrame:
        """Rows of ``table`` for the batch's files: an IN filter the scan can prune on, or a semi-join."""
        if paths is not None:
            return table.filter(F.col("file_path").isin(paths))
        return table.join(broadcast_if_small(files.select("file_path")), "file_path", "left_semi")

    def process_batch(self, deliveries: DataFrame, epoch_id: int) -> None:
        deliveries = deliveries.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
        arrivals = deliveries.select("file_path", "received_at").unionByName(
            self.unlanded_deliveries().select("file_path", "received_at")
        )
        firsts = arrivals.groupBy("file_path").agg(F.min("received_at").alias("first_received")).persist()
        listed = [r.file_path for r in firsts.select("file_path").limit(MAX_LISTED_FILES + 1).collect()]
        paths = listed if len(listed) <= MAX_LISTED_FILES else None
        done = self._restrict(self.ingested.read(INGESTED_SCHEMA).select("file_path"), paths, firsts)
        new_files = firsts.join(done, "file_path", "left_anti").persist()
        try:
            new_paths = None if paths is None else [r.file_path for r in new_files.select("file_path").collect()]
            lines = self._restrict(self.export_lines(), new_paths, new_files)
            landed = new_files.join(lines.select("file_path").distinct(), "file_path", "left_semi").persist()
            missing = new_files.join(landed, "file_path", "left_anti").select("file_path")
            unlanded = deliveries.join(broadcast_if_small(missing), "file_path", "left_semi").select(
                "delivery_id", "file_path", "station_code", "received_at"
            )
            self.unlanded.write_batch(unlanded, epoch_id)

            parsed = parse_exports(lines)
            self.rejects.write_batch(
                parsed.filter(F.col("reason").isNotNull()).select(
                    "file_path", "line_no", "reason", F.col("text").alias("raw_text")
                ),
                epoch_id,
            )
            ranked = parsed.filter(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS).join(
                broadcast_if_small(landed), "file_path", "inner"
            )
            self.current.append(ranked)
            if (epoch_id + 1) % self.compact_every == 0:
                self.current.compact()
            self.ingested.write_batch(landed.select("file_path", "first_received"), epoch_id)
            landed.unpersist()
        finally:
            new_files.unpersist()
            firsts.unpersist()

    def start(self, deliveries: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = deliveries.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    def current_table(self) -> DataFrame:
        cur = self.current.read()
        if cur is None:
            schema = (
                "station_code string, obs_time timestamp_ntz, temperature double, precipitation double, "
                "pressure double, humidity double, hour int, month int, file_path string, line_no int"
            )
            return self.spark.createDataFrame([], schema)
        return cur.select(*CURRENT_COLUMNS)

    def unlanded_deliveries(self) -> DataFrame:
        """Deliveries whose file has no lines so far; one that lands later leaves this report."""
        landed = self.ingested.read(INGESTED_SCHEMA).select("file_path")
        return self.unlanded.read(UNLANDED_SCHEMA).join(landed, "file_path", "left_anti")

    def rejected_lines(self) -> DataFrame:
        return self.rejects.read(REJECT_SCHEMA)
