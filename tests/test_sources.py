"""Raw-line parsers, CSV and text sinks, and itemset text forms."""

from __future__ import annotations

import csv
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.functions.itemsets import render_tuple
from basketry.operators.ordering import report_order
from basketry.sources import interactions as csv_lines
from basketry.sources import itemset_text
from basketry.sources.reviews import parse_review_lines, read_json_records, review_line_rejects
from basketry.sources.storage import Workspace
from basketry.sources.tables import read_table


def _lines(spark, texts, file="f.csv"):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], "file string, line_no int, line string")


def test_interaction_edge_cases(spark):
    # Malformed CSV lines made up for the test.
    texts = ["user_id,business_id", "u1,a", "user_id,business_id", "u2,", 'u3,"x,y"', "u4, b", "u5,c,extra", "u6", "",
             'u7,"say ""hi"""']
    lines = _lines(spark, [t + "\r" for t in texts])
    rows = {(r["user_id"], r["business_id"]) for r in csv_lines.parse_interaction_lines(lines).collect()}
    assert rows == {("u1", "a"), ("u3", "x,y"), ("u4", " b"), ("u5", "c"), ("u7", 'say "hi"')}
    reasons = {r["line_no"]: r["reason"] for r in csv_lines.interaction_line_rejects(lines).collect()}
    assert reasons == {1: "header", 3: "header", 4: "empty_field", 8: "short", 9: "empty"}


def _python_csv_rows(rows):
    firsts = {}
    for file, line_no, line in rows:
        if file not in firsts or line_no < firsts[file][0]:
            firsts[file] = (line_no, line)
    out = Counter()
    for file, line_no, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        header = firsts[file][1]
        header = header[:-1] if header.endswith("\r") else header
        if text == header or text == "":
            continue
        fields = next(csv.reader([text]))
        if len(fields) < 2 or fields[0] == "" or fields[1] == "":
            continue
        out[(file, line_no, fields[0], fields[1])] += 1
    return out


def test_interaction_parse_matches_python_csv(spark, medium_dir):
    lines = read_table(spark, medium_dir, "interaction_lines")
    raw = [(r["file"], r["line_no"], r["line"]) for r in lines.collect()]
    parsed = Counter(tuple(r) for r in csv_lines.parse_interaction_lines(lines).collect())
    assert parsed == _python_csv_rows(raw)
    assert csv_lines.parse_interaction_lines(lines).count() + csv_lines.interaction_line_rejects(lines).count() \
        == lines.count()


def test_csv_round_trip_keeps_white_space_and_quotes(spark):
    rows = [("u1", " b"), ("u2", "b "), ("u3", "x,y"), ("u4", 'q"q'), ("u1", " b"), ("user_id", "b")]
    df = spark.createDataFrame(rows, "user_id string, business_id string")
    path = Workspace(spark, "t-csv").path("rows.csv")
    csv_lines.write_interactions_csv(df, path)
    back = csv_lines.read_interactions_csv(spark, path)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


# The review lines below are made up for the test.
REVIEW_LINES = [
    '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4, "useful": 0, "funny": 0, "cool": 1, '
    '"text": "fine", "date": "2020-01-02 03:04:05"}',
    '{"review_id": "r2", "stars": "4", "text": 5, "date": "2020-01-02T03:04:05", "cool": 2.0}',
    '{"review_id": "r3", "sta',
    "",
    "[1, 2]",
    '{"user_id": null, "review_id": "r4", "source": "x", "business_id": "b\\u00e9"}\r',
]


def test_review_lines(spark):
    lines = _lines(spark, REVIEW_LINES, "drop.json")
    parsed = {r["line_no"]: r for r in parse_review_lines(lines).collect()}
    assert set(parsed) == {1, 2, 6}
    first = parsed[1]
    assert (first["review_id"], first["user_id"], first["stars"], first["cool"], first["text"]) == ("r1", "u1", 4, 1, "fine")
    assert first["date"].strftime("%Y-%m-%d %H:%M:%S") == "2020-01-02 03:04:05"
    second = parsed[2]
    assert (second["stars"], second["text"], second["date"], second["cool"]) == (None, None, None, None)
    assert (parsed[6]["user_id"], parsed[6]["business_id"]) == (None, "bé")
    assert sorted(r["line_no"] for r in review_line_rejects(lines).collect()) == [3, 4, 5]


def test_json_reader_with_schema(spark):
    ws = Workspace(spark, "t-json")
    # Made-up business records for the test.
    records = ['{"business_id": "b1", "state": "NV", "name": "ignored"}', '{"business_id": "b2", "state": "AZ"}',
               '{"business_id": "b4"}']
    spark.createDataFrame([(r,) for r in records], "value string").write.text(ws.path("b"))
    df = read_json_records(spark, ws.path("b"), "business_id string, state string")
    assert sorted(tuple(r) for r in df.drop("_broken").collect()) == [("b1", "NV"), ("b2", "AZ"), ("b4", None)]


def test_saved_itemset_lines(spark):
    # Saved lines made up for the test, with stray carriage returns and padding.
    texts = ["'a', 'b'", "\"o'neil-place\", '12'", "'1'\r", "'x'  \t", "", "'a', 'b'"]
    lines = spark.createDataFrame([("run", i + 1, t) for i, t in enumerate(texts)], "run_id string, line_no int, line string")
    loaded = {r["line_no"]: (r["itemset"], r["size"]) for r in itemset_text.load_saved_itemsets(lines).collect()}
    assert loaded == {1: (["a", "b"], 2), 2: (["o'neil-place", "12"], 2), 3: (["1"], 1), 4: (["x"], 1),
                      6: (["a", "b"], 2)}
    rendered = {r["line_no"]: r["line"] for r in itemset_text.render_saved_lines(
        itemset_text.load_saved_itemsets(lines)).collect()}
    assert rendered == {1: "'a', 'b'", 2: None, 3: "'1'", 4: "'x'", 6: "'a', 'b'"}


def test_text_sinks_refuse_unsafe_items_and_parquet_keeps_them(spark):
    ws = Workspace(spark, "t-text")
    itemsets = spark.createDataFrame([(["o'neil"], 1), (["a", "b"], 2)], "itemset array<string>, size int")
    with pytest.raises(Exception):
        itemset_text.write_itemset_lines(itemsets, ws.path("lines"))
    itemset_text.write_itemsets_parquet(itemsets, ws.path("pq"))
    back = itemset_text.read_itemsets_parquet(spark, ws.path("pq"))
    assert sorted(r["itemset"] for r in back.collect()) == [["a", "b"], ["o'neil"]]
    safe = itemsets.where(F.size("itemset") == 2)
    itemset_text.write_itemset_lines(safe, ws.path("safe"))
    assert [r["itemset"] for r in itemset_text.read_itemset_lines(spark, ws.path("safe")).collect()] == [["a", "b"]]


def test_report_order_and_rendering(spark):
    df = spark.createDataFrame([(["a!", "b"],), (["98"],), (["a", "b"],), (["100", "98"],), (["100"],)],
                               "itemset array<string>")
    ordered = [r["itemset"] for r in report_order(df).collect()]
    assert ordered == [["100"], ["98"], ["100", "98"], ["a", "b"], ["a!", "b"]]
    assert df.select(render_tuple(F.col("itemset"))).where(F.size("itemset") == 1).orderBy(F.lit(1)).first()[0] \
        in ("('98')", "('100')")
