"""Streaming jobs over delivery files the test writes itself, with a restart between arrivals."""

from __future__ import annotations

from collections import Counter

from basketry.sources.storage import Workspace
from basketry.streaming import jobs
from basketry.streaming.sinks import UpsertLog, run_available
from basketry.streaming.source import LINES, land_review_lines

# Review deliveries made up for the test: repeats, an edit, a late record, bad lines and a CR.
FIRST = [
    '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5, "date": "2024-05-01 10:00:00"}',
    '{"review_id": "r2", "user_id": "u1", "business_id": "b2", "stars": 4, "date": "2024-05-01 11:00:00"}',
    '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5, "date": "2024-05-01 10:00:00"}',
    '{"review_id": "r3", "sta',
    "",
]
SECOND = [
    '{"review_id": "r2", "user_id": "u1", "business_id": "b2", "stars": 1, "date": "2024-05-01 11:00:00"}\r',
    '{"review_id": "r4", "user_id": "u2", "business_id": "b1", "stars": "3", "date": "2023-01-01 00:00:00"}',
    '{"review_id": "r5", "business_id": "b2", "date": "2024-05-02 09:00:00"}',
]


def _land(spark, landing, name, lines):
    rows = [(name, n, line) for n, line in enumerate(lines, 1)]
    land_review_lines(spark.createDataFrame(rows, LINES), landing)


def _run(query):
    for q in (query if isinstance(query, list) else [query]):
        run_available(q)


def test_streams_survive_a_restart(spark):
    ws = Workspace(spark, "t-stream")
    landing, state = ws.path("landing"), ws.path("state")
    businesses = spark.createDataFrame([("b1",), ("b1",)], "business_id string")
    starts = {
        "extract": lambda: jobs.start_extract_interactions(spark, landing, state, businesses),
        "support": lambda: jobs.start_item_support(spark, landing, state),
        "daily": lambda: jobs.start_daily_review_counts(spark, landing, state),
        "dedupe": lambda: jobs.start_dedupe_reviews(spark, landing, state),
    }
    _land(spark, landing, "drop 0.json", FIRST)
    for start in starts.values():
        _run(start())
    compacted = jobs.compact_upsert_logs(spark, state)
    assert set(compacted) == {"pair_counts", "day_counts", "first_arrivals"}
    assert all(batch is not None for batch in compacted.values())
    _land(spark, landing, "drop 1%.json", SECOND)
    for start in starts.values():
        _run(start())
    for start in starts.values():
        _run(start())

    extracted = Counter(tuple(r) for r in jobs.extracted_interactions(spark, state).collect())
    assert extracted == Counter({("u1", "b1"): 4, ("u2", "b1"): 2})
    quarantine = spark.read.parquet(f"{state}/quarantine").select("file", "line_no").collect()
    assert sorted(tuple(r) for r in quarantine) == [("drop 0.json", 4), ("drop 0.json", 5)]

    support = {r["business_id"]: (r["n_records"], r["n_users"]) for r in jobs.item_support(spark, state).collect()}
    assert support == {"b1": (3, 2), "b2": (3, 1)}

    daily = {(str(r["day"]), r["business_id"]): (r["n_records"], r["n_reviews"])
             for r in jobs.daily_review_counts(spark, state).collect()}
    assert daily == {("2024-05-01", "b1"): (2, 1), ("2024-05-01", "b2"): (2, 1), ("2023-01-01", "b1"): (1, 1),
                     ("2024-05-02", "b2"): (1, 1)}

    firsts = {r["review_id"]: (r["file"], r["line_no"], r["stars"]) for r in jobs.deduped_reviews(spark, state).collect()}
    assert firsts == {"r1": ("drop 0.json", 1, 5), "r2": ("drop 0.json", 2, 4), "r4": ("drop 1%.json", 2, None),
                      "r5": ("drop 1%.json", 3, None)}

    written = spark.read.parquet(f"{state}/first_arrivals").groupBy("review_id").count()
    assert {r["review_id"]: r["count"] for r in written.collect()} == dict.fromkeys(firsts, 1)


def test_empty_delivery(spark):
    ws = Workspace(spark, "t-no-delivery")
    landing, state = ws.path("landing"), ws.path("state")
    _land(spark, landing, "none", [])
    businesses = spark.createDataFrame([("b1",)], "business_id string")
    _run(jobs.start_extract_interactions(spark, landing, state, businesses))
    for start in (jobs.start_item_support, jobs.start_qualified_users, jobs.start_frequent_pairs,
                  jobs.start_daily_review_counts, jobs.start_watermarked_counts, jobs.start_dedupe_reviews):
        _run(start(spark, landing, state))
    for result in (jobs.extracted_interactions, jobs.item_support, jobs.qualified_users, jobs.frequent_pairs,
                   jobs.daily_review_counts, jobs.watermarked_counts, jobs.deduped_reviews):
        assert result(spark, state).count() == 0


def test_watermark_drops_only_late_records(spark):
    ws = Workspace(spark, "t-watermark")
    landing, state = ws.path("landing"), ws.path("state")
    _land(spark, landing, "drop 0.json", FIRST)
    _run(jobs.start_watermarked_counts(spark, landing, state))
    _land(spark, landing, "drop 1%.json", SECOND + [
        '{"review_id": "r9", "business_id": "b3", "date": "2024-06-30 00:00:00"}'])
    _run(jobs.start_watermarked_counts(spark, landing, state))
    _land(spark, landing, "drop 2.json", ['{"review_id": "r10", "business_id": "b3", "date": "2024-07-30 00:00:00"}'])
    _run(jobs.start_watermarked_counts(spark, landing, state))
    counts = {(str(r["day"]), r["business_id"]): r["n_records"] for r in jobs.watermarked_counts(spark, state).collect()}
    assert ("2023-01-01", "b1") not in counts
    assert counts.get(("2024-05-01", "b1")) == 2
    assert all(n >= 1 for n in counts.values())


def test_upsert_log_reads_the_same_after_compaction(spark):
    ws = Workspace(spark, "t-upsert")
    log = UpsertLog(ws.path("log"))
    schema = jobs._PAIR_COUNT
    keys = ["business_id", "user_id"]

    def batch(batch_id, rows):
        log(spark.createDataFrame(rows, schema), batch_id)

    def current():
        return sorted(tuple(r) for r in log.latest(spark, keys, schema).collect())

    batch(0, [("b1", "u1", 1), ("b1", "u2", 2)])
    batch(1, [("b1", "u1", 3)])
    assert log.compact(spark, keys, schema) == 1
    assert current() == [("b1", "u1", 3), ("b1", "u2", 2)]
    assert log.compact(spark, keys, schema) == 1
    assert current() == [("b1", "u1", 3), ("b1", "u2", 2)]
    batch(2, [("b1", "u2", 5), ("b2", "u1", 1)])
    batch(2, [("b1", "u2", 4), ("b2", "u1", 1)])
    assert current() == [("b1", "u1", 3), ("b1", "u2", 4), ("b2", "u1", 1)]
    assert log.compact(spark, keys, schema) == 2
    batch(3, [("b1", "u1", 7)])
    assert current() == [("b1", "u1", 7), ("b1", "u2", 4), ("b2", "u1", 1)]


def test_compaction_of_an_empty_state_folder(spark):
    ws = Workspace(spark, "t-upsert-empty")
    assert jobs.compact_upsert_logs(spark, ws.path("state")) == {}
