"""A ``foreachBatch`` sink that survives restarts.

Each micro-batch lands in its own folder ``epoch=<id>/attempt=<uuid>``.  A
batch replayed after a restart finds its epoch already committed (Spark
wrote ``_SUCCESS``) and is skipped, so every epoch counts once; a stopped
write leaves an uncommitted attempt that readers ignore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class EpochTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _glob(self, pattern: str):
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
        return fs.globStatus(p) or []

    def committed_attempts(self) -> dict[int, str]:
        """Epoch id to the folder of one committed attempt."""
        out: dict[int, str] = {}
        for st in self._glob("epoch=*/attempt=*/_SUCCESS"):
            attempt = st.getPath().getParent()
            epoch = int(attempt.getParent().getName().split("=", 1)[1])
            out.setdefault(epoch, attempt.toString())
        return out

    def is_committed(self, epoch_id: int) -> bool:
        return bool(self._glob(f"epoch={epoch_id}/attempt=*/_SUCCESS"))

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        if self.is_committed(epoch_id):
            return
        target = f"{self.path}/epoch={epoch_id}/attempt={uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(target)

    def read(self, schema: str) -> DataFrame:
        """All committed batches with their ``epoch``; an empty table before the first one."""
        attempts = self.committed_attempts()
        if not attempts:
            return self.spark.createDataFrame([], f"{schema}, epoch int")
        return (
            self.spark.read.option("basePath", self.path)
            .parquet(*attempts.values())
            .drop("attempt")
        )
