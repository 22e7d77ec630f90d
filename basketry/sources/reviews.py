"""Review JSON lines: typed records against an explicit schema, and their quarantine.

A raw review delivery is a set of files of JSON lines. Each line that is one
JSON object yields one typed record; a line that is empty, truncated or not
an object yields a quarantine row instead. Fields are read by key: a missing
key, a JSON null or a value of the wrong JSON type gives null in that field
only (the string ``"4"`` is not a star rating). Dates are the text
``YYYY-MM-DD HH:MM:SS`` read as UTC.

Lines are parsed once into Spark's variant type; each field is then taken
from the variant with the type the schema declares, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.itemsets import drop_final_cr

# The review record: field name and its type, in output order.
REVIEW_RECORD = T.StructType([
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
USER_KEY = T.StructType([REVIEW_RECORD["user_id"]])
REVIEW_COLUMNS = [f.name for f in REVIEW_RECORD.fields]
# Set after each line while it is parsed; no delivery holds this text.
_CLOSING = "end of line 5f0e6c1d7ab94f7c8c1b2d3e4f506172"
DATE_TEXT_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _field(value: Column, name: str, data_type: T.DataType) -> Column:
    node = F.variant_get(value, f"$.{name}", "variant")
    kind = F.schema_of_variant(node)
    if isinstance(data_type, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(value, f"$.{name}", "string"))
    if isinstance(data_type, T.IntegerType):
        return F.when(kind == "BIGINT", F.try_variant_get(value, f"$.{name}", "int"))
    if isinstance(data_type, T.TimestampType):
        text = F.when(kind == "STRING", F.try_variant_get(value, f"$.{name}", "string"))
        return F.when(text.rlike(DATE_TEXT_PATTERN),
                      F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    raise TypeError(f"unsupported field type {data_type}")


def _with_json(lines: DataFrame) -> DataFrame:
    """Parse each line as the first element of an array that must hold just a closing mark besides.

    An object followed by anything but white space breaks the array, moves the
    mark or cuts it off. A repeated key counts with its last value.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), drop_final_cr(F.col("line")), F.lit(f',"{_CLOSING}"]')))
    value = F.variant_get("_array", "$[0]", "variant")
    alone = ((F.try_variant_get("_array", "$[1]", "string") == _CLOSING)
             & F.variant_get("_array", "$[2]", "variant").isNull())
    is_object = F.coalesce(F.schema_of_variant("_json").startswith("OBJECT") & alone, F.lit(False))
    return (lines.withColumn("_array", wrapped).withColumn("_json", value)
            .withColumn("_is_object", is_object).drop("_array"))


def _record_fields(record: T.StructType) -> list[Column]:
    return [_field(F.col("_json"), f.name, f.dataType).alias(f.name) for f in record.fields]


def classified_review_lines(lines: DataFrame, record: T.StructType = REVIEW_RECORD) -> DataFrame:
    """(file, line_no, line, is_record, <record fields>) for every line; fields are null unless it is a JSON object."""
    parsed = _with_json(lines).withColumn("_json", F.when(F.col("_is_object"), F.col("_json")))
    return parsed.select("file", "line_no", "line", F.col("_is_object").alias("is_record"), *_record_fields(record))


def parse_review_lines(lines: DataFrame, record: T.StructType = REVIEW_RECORD) -> DataFrame:
    """(file, line_no, <record fields>) for every line that is a JSON object."""
    parsed = _with_json(lines).where("_is_object")
    return parsed.select("file", "line_no", *_record_fields(record))


def review_line_rejects(lines: DataFrame) -> DataFrame:
    """(file, line_no, line) for every line that is not one JSON object."""
    return _with_json(lines).where(~F.col("_is_object")).select("file", "line_no", "line")


def read_json_records(spark, path: str, schema: str) -> DataFrame:
    """Read JSON-lines files with an explicit schema, plus ``_broken``: the text of a record that can't be read.

    Unknown keys are ignored.
    """
    return (spark.read.schema(f"{schema}, _broken string").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_broken").json(path))
