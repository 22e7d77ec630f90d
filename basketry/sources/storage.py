"""Materialized intermediate tables below the session's shared folder.

Iterative jobs (one pass per itemset size) cut their lineage by writing each
level as Parquet and reading it back. A written table survives the loss of
any executor, keeps the plan of the next level short, and gives adaptive
execution exact sizes for its join decisions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketry.session import shared_dir


class Workspace:
    """A fresh folder for one job run, below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        base = root.rstrip("/") if root else f"{shared_dir(spark)}/basketry"
        self.root = f"{base}/{job}-{uuid.uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame reading it back."""
        target = self.path(name)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def save_counted(self, df: DataFrame, name: str) -> tuple[DataFrame, int]:
        """Like :meth:`save`, also returning the number of rows written (observed during the write)."""
        saved, observed = self.save_observed(df, name, F.count(F.lit(1)).alias("n"))
        return saved, int(observed["n"])

    def save_observed(self, df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, dict]:
        """Like :meth:`save`, also returning aggregate ``metrics`` of the written rows.

        The metrics are computed by the write itself, so no second pass reads the table.
        """
        observation = Observation(f"rows-{uuid.uuid4().hex[:8]}")
        saved = self.save(df.observe(observation, *metrics), name)
        return saved, observation.get

    def child(self, name: str) -> "Workspace":
        return Workspace(self.spark, name, root=self.root)
