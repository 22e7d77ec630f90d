"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "basketry") -> SparkSession:
    """Return a local-mode session configured for these jobs.

    Adaptive query execution stays on so that joins against small runtime
    results become broadcasts and skewed partitions are split. A checkpoint
    folder is set only when the environment names none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so that a lost
    executor never takes a materialized level or report with it. A session
    in local mode without the setting gets a fresh local folder; on a
    cluster the setting is required.
    """
    value = _configured_checkpoint_dir(spark)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach")
        value = tempfile.mkdtemp(prefix="basketry-ckpt-")
        spark.conf.set(CHECKPOINT_DIR_KEY, value)
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")
