"""Valid but unusual input, with expected values written by hand. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.functions.thresholds import ceil_div_column
from basketry.operators.approx import approx_distinct
from basketry.plans.extraction import extract_from_json
from basketry.sources.interactions import (interaction_line_rejects, parse_interaction_lines, read_interactions_csv,
                                           write_interactions_csv)
from basketry.sources.reviews import parse_review_lines, review_line_rejects
from basketry.sources.storage import Workspace


def raw_lines(spark, *texts, file="f"):
    return spark.createDataFrame([(file, n, text) for n, text in enumerate(texts, 1)],
                                 "file string, line_no int, line string")


def test_quoted_fields_of_any_length(spark):
    lines = raw_lines(spark, "user_id,business_id", 'u1,"' + "x" * 200_000 + '"', 'u2,"' + '""' * 50_000 + '"',
                      'u3,"a,""b"""', "user_id,business_id")
    rows = {r["user_id"]: r["business_id"] for r in parse_interaction_lines(lines).collect()}
    assert rows == {"u1": "x" * 200_000, "u2": '"' * 50_000, "u3": 'a,"b"'}
    assert {(r["line_no"], r["reason"]) for r in interaction_line_rejects(lines).collect()} == {
        (1, "header"), (5, "header")}


def test_a_header_counts_in_its_own_file_only(spark):
    lines = raw_lines(spark, "a,b", "c,d", file="one").unionByName(raw_lines(spark, "c,d", "a,b", file="two"))
    assert {(r["file"], r["line_no"]) for r in parse_interaction_lines(lines).collect()} == {("one", 2), ("two", 2)}


def test_exactly_one_json_object_per_line(spark):
    good = ['{"review_id":"r"}', '{"review_id":"r"}\t', ' {"review_id":"r"} ', '{"review_id":"x","review_id":"r"}']
    bad = ['{"a":1} {"b":2}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} junk}', '{"a":1}]', "[]", "1", "", "null",
           '{"a":1', '{"a":1},', '{"review_id":"a"},{"review_id":"b"}]', '{"review_id":"a"},5]']
    lines = raw_lines(spark, *good, *bad)
    assert [r["review_id"] for r in parse_review_lines(lines).collect()] == ["r"] * len(good)
    assert sorted(r["line_no"] for r in review_line_rejects(lines).collect()) == list(
        range(len(good) + 1, len(good) + len(bad) + 1))


def test_csv_files_keep_every_id(spark):
    rows = [("a\nb", "x"), ("a\rb", "y"), ("", "z"), (" p ", 'q"r'), ("back\\slash", "c,d"), ("u", "")]
    path = Workspace(spark, "t-csv").path("ids.csv")
    write_interactions_csv(spark.createDataFrame(rows, "user_id string, business_id string"), path)
    assert sorted(map(tuple, read_interactions_csv(spark, path).collect())) == sorted(rows)


def test_exact_ceiling_of_large_counts(spark):
    n, support = 2_500_000, 5_000
    found = spark.range(1).select(ceil_div_column(F.lit(n // 2 * support), n).alias("s")).first()["s"]
    assert found == 2_500


def test_distinct_sketch_of_small_and_large_groups(spark):
    sizes = [1, 2, 10, 500, 50_000]
    rows = spark.createDataFrame([(n,) for n in sizes], "g int").withColumn("v", F.explode(F.sequence(F.lit(1), "g")))
    for row in approx_distinct(rows, "g", "v").collect():
        assert abs(row["approx"] - row["g"]) <= 0.06 * row["g"]


def test_broken_json_records_are_set_aside(spark):
    ws = Workspace(spark, "t-json")
    spark.createDataFrame([('{"business_id":"b","state":"NV"}',)], "value string").write.text(ws.path("b"))
    spark.createDataFrame([('{"business_id":"b","user_id":"u"}',), ('{"business_id":"b","user',),
                           ('{"business_id":"b"}',)], "value string").write.text(ws.path("r"))
    found = extract_from_json(spark, ws.path("b"), ws.path("r"), ws.path("out"))
    assert [tuple(r) for r in found.collect()] == [("u", "b")]
    rejected = spark.read.parquet(ws.path("out") + ".rejected").collect()
    assert sorted(tuple(r) for r in rejected) == [("reviews", '{"business_id":"b","user'),
                                                  ("reviews", '{"business_id":"b"}')]
