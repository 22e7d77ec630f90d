"""Streaming jobs over arriving review deliveries.

Each job has a ``start_*`` function that starts the query with an
``availableNow`` trigger (process what has arrived, then stop, which suits
scheduled runs) and a reader that returns the current result from the
job's state folder. Checkpoints live in that folder, so a stopped job
restarts where it left off, neither losing nor repeating rows.

Running state is kept by Spark's state store: distinct-count jobs aggregate
by (group, value) pairs, so each key's state is one count and a busy
business spreads over many keys; the exact distinct count is then read
from those pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.times import utc_date
from basketry.operators.baskets import build_baskets
from basketry.operators.bursts import review_bursts
from basketry.operators.counting import pair_counts
from basketry.plans.common import QUALIFY_MORE_THAN, user_support
from basketry.plans.extraction import extract_interactions
from basketry.sources.storage import Workspace
from basketry.streaming.sinks import UpsertLog
from basketry.streaming.source import parsed_review_stream, rejected_review_stream

# Event-time delay after which late records are dropped by the watermarked counts.
LATE_DELAY = "3 days"


def _start(df: DataFrame, state_dir: str, name: str, mode: str = "append", sink=None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).trigger(availableNow=True)
              .option("checkpointLocation", f"{state_dir}/checkpoints/{name}"))
    if sink is None:
        return writer.format("parquet").option("path", f"{state_dir}/{name}").start()
    return writer.foreachBatch(sink).start()


def start_extract_interactions(spark: SparkSession, landing_dir: str, state_dir: str,
                               businesses_in_state: DataFrame) -> list[StreamingQuery]:
    """Append (user_id, business_id) rows of arriving records of the given businesses; quarantine bad lines."""
    rows = extract_interactions(parsed_review_stream(spark, landing_dir), businesses_in_state)
    rejects = rejected_review_stream(spark, landing_dir)
    return [_start(rows, state_dir, "interactions"), _start(rejects, state_dir, "quarantine")]


def extracted_interactions(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema("user_id string, business_id string").parquet(f"{state_dir}/interactions")


_PAIR_COUNT = T.StructType([T.StructField("business_id", T.StringType()), T.StructField("user_id", T.StringType()),
                            T.StructField("n", T.LongType())])


def start_item_support(spark: SparkSession, landing_dir: str, state_dir: str) -> StreamingQuery:
    """Running record counts per (business, user), the state behind per-business counts."""
    records = parsed_review_stream(spark, landing_dir).where(F.col("business_id").isNotNull())
    counts = records.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, state_dir, "pair_counts", "update", UpsertLog(f"{state_dir}/pair_counts"))


def item_support(spark: SparkSession, state_dir: str) -> DataFrame:
    """(business_id, n_records, n_users) from the running pair counts."""
    pairs = UpsertLog(f"{state_dir}/pair_counts").latest(spark, ["business_id", "user_id"], _PAIR_COUNT)
    return pairs.groupBy("business_id").agg(F.sum("n").cast("long").alias("n_records"),
                                            F.count("user_id").cast("long").alias("n_users"))


_USER_COUNT = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("business_id", T.StringType()),
                            T.StructField("n", T.LongType())])


def start_qualified_users(spark: SparkSession, landing_dir: str, state_dir: str) -> StreamingQuery:
    """Running record counts per (user, business) of records naming both."""
    records = parsed_review_stream(spark, landing_dir).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    counts = records.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, state_dir, "user_counts", "update", UpsertLog(f"{state_dir}/user_counts"))


def qualified_users(spark: SparkSession, state_dir: str, more_than: int = QUALIFY_MORE_THAN) -> DataFrame:
    """(user_id, n_rows, n_items) of users with more than ``more_than`` records so far."""
    pairs = UpsertLog(f"{state_dir}/user_counts").latest(spark, ["user_id", "business_id"], _USER_COUNT)
    per_user = pairs.groupBy("user_id").agg(F.sum("n").cast("long").alias("n_rows"),
                                            F.count(F.lit(1)).cast("long").alias("n_items"))
    return per_user.where(F.col("n_rows") > more_than)


def start_frequent_pairs(spark: SparkSession, landing_dir: str, state_dir: str) -> StreamingQuery:
    """Append each new distinct (user, business) pair once; the deduplication state remembers seen pairs."""
    records = parsed_review_stream(spark, landing_dir).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    pairs = records.select("user_id", "business_id").dropDuplicates(["user_id", "business_id"])
    return _start(pairs, state_dir, "basket_pairs")


def frequent_pairs(spark: SparkSession, state_dir: str) -> DataFrame:
    """(item_a, item_b, support) of pairs held by at least s = max(4, ceil(N / 1000)) user baskets."""
    pairs = spark.read.schema("user_id string, business_id string").parquet(f"{state_dir}/basket_pairs")
    baskets, n = Workspace(spark, "stream-frequent-pairs").save_counted(
        build_baskets(pairs, "user_id", "business_id"), "baskets")
    if not n:
        return spark.createDataFrame([], "item_a string, item_b string, support bigint")
    s = user_support(n)
    return pair_counts(baskets, "user_id", s).where(F.col("support") >= s)


_DAY_COUNT = T.StructType([T.StructField("day", T.DateType()), T.StructField("business_id", T.StringType()),
                           T.StructField("review_id", T.StringType()), T.StructField("n", T.LongType())])


def start_daily_review_counts(spark: SparkSession, landing_dir: str, state_dir: str) -> StreamingQuery:
    """Running counts per (UTC day, business, review id); no watermark, so late records still count."""
    records = parsed_review_stream(spark, landing_dir).where(
        F.col("business_id").isNotNull() & F.col("date").isNotNull())
    counts = (records.withColumn("day", utc_date(F.col("date")))
              .groupBy("day", "business_id", "review_id").agg(F.count(F.lit(1)).alias("n")))
    return _start(counts, state_dir, "day_counts", "update", UpsertLog(f"{state_dir}/day_counts"))


def daily_review_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """(day, business_id, n_records, n_reviews) from the running counts."""
    counts = UpsertLog(f"{state_dir}/day_counts").latest(spark, ["day", "business_id", "review_id"], _DAY_COUNT)
    return counts.groupBy("day", "business_id").agg(F.sum("n").cast("long").alias("n_records"),
                                                    F.count("review_id").cast("long").alias("n_reviews"))


def start_watermarked_counts(spark: SparkSession, landing_dir: str, state_dir: str,
                             delay: str = LATE_DELAY) -> StreamingQuery:
    """Daily per-business counts, final once the watermark passes; records later than ``delay`` are dropped.

    Windows are UTC days. The watermark trails the largest event time seen
    by ``delay``, so each day's state is dropped and its row appended once
    the stream has moved past it.
    """
    records = parsed_review_stream(spark, landing_dir).where(
        F.col("business_id").isNotNull() & F.col("date").isNotNull())
    counts = (records.withWatermark("date", delay)
              .groupBy(F.window("date", "1 day"), "business_id")
              .agg(F.count(F.lit(1)).alias("n_records"))
              .select(utc_date(F.col("window.start")).alias("day"), "business_id",
                      F.col("n_records").cast("long").alias("n_records")))
    return _start(counts, state_dir, "watermarked_counts")


def watermarked_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema("day date, business_id string, n_records bigint").parquet(
        f"{state_dir}/watermarked_counts")


_FIRST = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("first", T.StructType([
        T.StructField("file", T.StringType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("user_id", T.StringType()), T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.IntegerType()), T.StructField("date", T.TimestampType())])),
])


def start_dedupe_reviews(spark: SparkSession, landing_dir: str, state_dir: str) -> StreamingQuery:
    """Append each review id's first arrival, the smallest (file, line_no) of the batch that brings it first.

    Ids already in the output are not written again. A batch replayed after
    a restart replaces its own rows and is compared with earlier batches only.
    """
    log = UpsertLog(f"{state_dir}/first_arrivals")

    def append_new(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("review_id").agg(
            F.min(F.struct("file", "line_no", "user_id", "business_id", "stars", "date")).alias("first"))
        if batch_id:
            seen = log.before(batch.sparkSession, _FIRST, batch_id).select("review_id")
            first = first.join(seen, "review_id", "left_anti")
        log(first, batch_id)

    records = parsed_review_stream(spark, landing_dir).where(F.col("review_id").isNotNull())
    return _start(records, state_dir, "first_arrivals", sink=append_new)


def deduped_reviews(spark: SparkSession, state_dir: str) -> DataFrame:
    """(review_id, file, line_no, user_id, business_id, stars, date) of first arrivals."""
    firsts = UpsertLog(f"{state_dir}/first_arrivals").latest(spark, ["review_id"], _FIRST)
    return firsts.select("review_id", "first.*")


_REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("first", T.StructType([
        T.StructField("file", T.StringType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("business_id", T.StringType()), T.StructField("stars", T.IntegerType()),
        T.StructField("date", T.TimestampType())])),
])
_BURSTS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("bursts", T.ArrayType(T.StructType([
        T.StructField("first_day", T.DateType()), T.StructField("last_day", T.DateType()),
        T.StructField("n_reviews", T.LongType()), T.StructField("mean_stars", T.DoubleType())]))),
])


def start_review_bursts(spark: SparkSession, landing_dir: str, state_dir: str, since: dt.date) -> StreamingQuery:
    """Report, after every micro-batch, all bursts of the businesses that it brought reviews of.

    Spark's state keeps the first arrival of each review. A late review changes
    the days around its own, so a business's bursts are worked out anew from its
    reviews and replace those reported before; a burst that vanishes leaves an
    empty report. A replayed batch overwrites its own reports.
    """
    reviews, reports = UpsertLog(f"{state_dir}/burst_reviews"), UpsertLog(f"{state_dir}/bursts")

    def report(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        reviews(batch, batch_id)
        touched = (reviews.up_to(session, _REVIEW, batch_id).where(F.col("batch_id") == batch_id)
                   .select("first.business_id").distinct())
        known = (reviews.up_to(session, _REVIEW, batch_id).groupBy("review_id").agg(F.min("first").alias("first"))
                 .select("first.*").join(touched, "business_id", "left_semi"))
        found = review_bursts(known, since)
        listed = found.groupBy("business_id").agg(
            F.array_sort(F.collect_list(F.struct(*_BURSTS["bursts"].dataType.elementType.names))).alias("bursts"))
        reports(touched.join(listed, "business_id", "left"), batch_id)

    records = parsed_review_stream(spark, landing_dir).dropna(subset=["review_id", "business_id", "date"])
    firsts = records.groupBy("review_id").agg(F.min(F.struct(*_REVIEW["first"].dataType.names)).alias("first"))
    return _start(firsts, state_dir, "burst_reviews", "update", report)


def reported_bursts(spark: SparkSession, state_dir: str) -> DataFrame:
    """(business_id, first_day, last_day, n_reviews, mean_stars) as last reported for each business."""
    latest = UpsertLog(f"{state_dir}/bursts").latest(spark, ["business_id"], _BURSTS)
    return latest.select("business_id", F.inline("bursts"))


# Upsert logs of the update-mode jobs: folder name, key columns and row schema.
UPSERT_LOGS = {
    "pair_counts": (["business_id", "user_id"], _PAIR_COUNT),
    "user_counts": (["user_id", "business_id"], _USER_COUNT),
    "day_counts": (["day", "business_id", "review_id"], _DAY_COUNT),
    "first_arrivals": (["review_id"], _FIRST),
}


def compact_upsert_logs(spark: SparkSession, state_dir: str) -> dict[str, int | None]:
    """Snapshot every upsert log present under ``state_dir``; returns the batch id each snapshot runs through.

    Run it between scheduled runs (while no job writes to the folder), so
    that readers start from the snapshot instead of every batch written.
    """
    done = {}
    for name, (keys, schema) in UPSERT_LOGS.items():
        log = UpsertLog(f"{state_dir}/{name}")
        try:
            spark.read.schema(schema).parquet(log.path)
        except AnalysisException:
            continue
        done[name] = log.compact(spark, keys, schema)
    return done
