"""Saved itemsets: the one-itemset-per-line text form and its Parquet equivalent.

The text form writes each itemset as Python string literals joined by
``", "`` (``'a', 'b'``), sorted by size and then by items. It cannot carry an
item with a quote or backslash, so writers refuse such items; Parquet
carries any item and is the lossless interchange format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.itemsets import parse_items, render_items, require_text_safe, strip_line_end, text_safe

SAVED_ITEMSETS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("itemset", T.ArrayType(T.StringType())),
    T.StructField("size", T.IntegerType()),
])


def load_saved_itemsets(lines: DataFrame) -> DataFrame:
    """(run_id, line_no, itemset, size) for every non-empty saved line, items in line order."""
    text = strip_line_end(F.col("line"))
    items = parse_items(F.col("_text"))
    return (lines.withColumn("_text", text).where(F.col("_text") != "")
            .select("run_id", "line_no", items.alias("itemset"))
            .withColumn("size", F.size("itemset")))


def render_saved_lines(itemsets: DataFrame) -> DataFrame:
    """(run_id, line_no, line): the text form of each itemset, null where it is not text safe."""
    line = F.when(text_safe(F.col("itemset")), render_items(F.col("itemset")))
    return itemsets.select("run_id", "line_no", line.alias("line"))


def write_itemset_lines(itemsets: DataFrame, path: str) -> None:
    """Write canonical itemsets as text lines, ordered by size then items.

    The sort is a range-partitioned ``orderBy``; part files follow the
    partition order. An item the text form cannot carry fails the job.
    """
    line = require_text_safe(F.col("itemset"), render_items(F.col("itemset")))
    ordered = itemsets.select(F.size("itemset").alias("_size"), "itemset").orderBy("_size", "itemset")
    ordered.select(line.alias("value")).write.mode("overwrite").text(path)


def read_itemset_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text-form itemset folder back into (itemset, size)."""
    lines = spark.read.text(path)
    text = strip_line_end(F.col("value"))
    return (lines.withColumn("_text", text).where(F.col("_text") != "")
            .select(parse_items(F.col("_text")).alias("itemset"))
            .withColumn("size", F.size("itemset")))


def write_itemsets_parquet(itemsets: DataFrame, path: str) -> None:
    itemsets.write.mode("overwrite").parquet(path)


def read_itemsets_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
