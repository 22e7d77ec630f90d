"""Explicit schemas of the input tables and a reader that applies them.

Every reader names its schema, so no job depends on inference, and column
pruning reaches the Parquet scan: a job that needs two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("attributes", T.StructType([
        T.StructField("price_range", T.IntegerType()),
        T.StructField("wifi", T.StringType()),
        T.StructField("outdoor_seating", T.BooleanType()),
    ])),
    T.StructField("categories", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

RAW_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ITEMSET_LINES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LISTING_SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
])

ERASURE_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
])

PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_brand", T.StringType()),
])

SCHEMAS = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "review_lines": RAW_LINES,
    "interaction_lines": RAW_LINES,
    "itemset_lines": ITEMSET_LINES,
    "review_feed": RAW_LINES,
    "listing_submissions": LISTING_SUBMISSIONS,
    "erasure_requests": ERASURE_REQUESTS,
    "lineitem": LINEITEM,
    "part": PART,
}


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
