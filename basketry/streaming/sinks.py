"""Durable sinks for streaming results.

Appending queries use Spark's file sink, which commits each micro-batch
exactly once. Stateful aggregations in update mode write through
:class:`UpsertLog`: every micro-batch's updated rows go to their own
folder, overwritten if the batch is replayed after a restart, and readers
take the row of the latest batch for each key. :meth:`UpsertLog.compact`
writes that current table as a snapshot, so later reads combine the newest
snapshot with the batches after it instead of every batch ever written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


class UpsertLog:
    """foreachBatch target that records each micro-batch's updated rows under ``batch_id=<id>``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    @property
    def snapshot_path(self) -> str:
        # A leading underscore keeps the snapshots out of the batch folders' listing.
        return f"{self.path}/_snapshots"

    def _newest_snapshot(self, spark: SparkSession) -> int | None:
        try:
            snapshots = spark.read.schema("through_batch long").parquet(self.snapshot_path)
        except AnalysisException:
            return None
        return snapshots.agg(F.max("through_batch")).first()[0]

    def before(self, spark: SparkSession, schema, batch_id: int) -> DataFrame:
        """Rows written by the micro-batches before ``batch_id``."""
        return self.up_to(spark, schema, batch_id - 1)

    def up_to(self, spark: SparkSession, schema, batch_id: int) -> DataFrame:
        """Rows written by the micro-batches through ``batch_id``, with the ``batch_id`` of each."""
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        return spark.read.schema(full).parquet(self.path).where(F.col("batch_id") <= batch_id)

    def _logged(self, spark: SparkSession, schema) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        batches = spark.read.schema(full).parquet(self.path)
        through = self._newest_snapshot(spark)
        if through is None:
            return batches
        snapshot = (spark.read.schema(T.StructType([*full.fields, T.StructField("through_batch", T.LongType())]))
                    .parquet(self.snapshot_path).where(F.col("through_batch") == through).drop("through_batch"))
        return snapshot.unionByName(batches.where(F.col("batch_id") > through))

    def latest(self, spark: SparkSession, key_cols: list[str], schema) -> DataFrame:
        """The current table: for each key, its row from the latest micro-batch."""
        logged = self._logged(spark, schema)
        values = [c for c in schema.fieldNames() if c not in key_cols and c != "batch_id"]
        latest = logged.groupBy(*key_cols).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*key_cols, "_v.*")

    def compact(self, spark: SparkSession, key_cols: list[str], schema) -> int | None:
        """Write the current table as a snapshot through the latest batch; returns that batch id.

        Each key keeps the id of the batch its row came from, so a snapshot
        reads like one more batch. Batches written later are read on top of
        it; a replayed batch after the snapshot is overwritten as before.
        Nothing is deleted: older batch folders stay where they are. With
        no batch after the newest snapshot, that snapshot stays as it is
        (it is never rewritten while being read).
        """
        logged = self._logged(spark, schema)
        through = logged.agg(F.max("batch_id")).first()[0]
        if through is None or through == self._newest_snapshot(spark):
            return through
        values = [c for c in schema.fieldNames() if c not in key_cols and c != "batch_id"]
        current = (logged.where(F.col("batch_id") <= through).groupBy(*key_cols)
                   .agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v"))
                   .select(*key_cols, "_v.*"))
        current.write.mode("overwrite").parquet(f"{self.snapshot_path}/through_batch={through}")
        return through


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything present, then check it."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
