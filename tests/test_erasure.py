"""Erasure of users' rows. All users and lines are made up for the tests, some of them broken on purpose."""

from __future__ import annotations

from basketry.operators.erasure import (owned_interaction_lines, owned_review_lines, owned_reviews, requested_users,
                                        rows_of_users, without_users)

JSON_LINES = [
    ('{"user_id":"u1","text":"by \\"u2\\""}', {"u1"}), ('{"user_id":"u2"}\r', {"u2"}), ('{"user_id":"U1"}', set()),
    ('{"user_id":null,"business_id":"u1"}', set()), ('{"user_id":"u1","text":"cut o', {"u1"}),
    ('{"friends":"u1","user_id":"u2"', {"u1", "u2"}), ("", set()), ('"u1', set()), ('{"user_id":"u12"', set()),
    ('{"user_id":"u1"} {"user_id":"u2"}', {"u1", "u2"}), ('{"user_id":"u9","a":"b"', set()),
]
CSV_LINES = [("u1,b", {"u1"}), ("u1", {"u1"}), ('"u2",b\r', {"u2"}), ("u2,", {"u2"}), (" u1,b", set()), ("b,u1", set()),
             ("", set()), ("u1x,b", set()), ("user_id,business_id", set())]


def check(spark, owned, table, expected_owners):
    """``expected_owners`` lists each row's values and the erased users it belongs to."""
    users = requested_users(spark.createDataFrame(
        [("u1",), (" u1 ",), ("u2 ",), (None,), ("",), ("  ",), ("u3",)], "user_id string"))
    assert sorted(r[0] for r in users.collect()) == ["u1", "u2", "u3"]
    counts = dict(map(tuple, rows_of_users(owned(table), users).collect()))
    assert counts == {u: n for u in ("u1", "u2", "u3") if (n := sum(u in owners for _, owners in expected_owners))}
    left = without_users(owned(table), users)
    assert left.columns == table.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted((row for row, owners in expected_owners if not owners), key=str)
    assert rows_of_users(owned(left), users).isEmpty()


def test_lines(spark):
    for owned, lines in ((owned_review_lines, JSON_LINES), (owned_interaction_lines, CSV_LINES)):
        rows = [(("file", n, line), owners) for n, (line, owners) in enumerate(lines + lines)]
        table = spark.createDataFrame([row for row, _ in rows], "file string, line_no int, line string")
        check(spark, owned, table, rows)


def test_reviews(spark):
    rows = [(("r1", "u1"), {"u1"}), (("r1", "u1"), {"u1"}), (("r2", None), set()), (("r3", "U1"), set()), (("r3", "U1"), set())]
    check(spark, owned_reviews, spark.createDataFrame([row for row, _ in rows], "review_id string, user_id string"), rows)
