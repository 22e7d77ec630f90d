"""Review bursts on a small made-up feed that stops, restarts and brings late reviews."""

from __future__ import annotations

import datetime as dt
import json

from basketry.sources.storage import Workspace
from basketry.streaming.jobs import reported_bursts, start_review_bursts
from basketry.streaming.sinks import run_available
from basketry.streaming.source import land_review_lines

START = dt.date(2026, 4, 1)


def reviews(business: str, day: int, n: int, stars, wave: int) -> list[str]:
    date = f"{START + dt.timedelta(days=day)} 23:59:59"
    return [json.dumps({"review_id": f"{business}-{day}-{wave}-{i}", "business_id": business, "stars": stars, "date": date})
            for i in range(n)]


def test_bursts_are_reported_and_corrected(spark):
    ws = Workspace(spark, "bursts")
    seen = []
    waves = [
        reviews("a", 10, 6, 1, 0) + reviews("a", 10, 6, 5, 0) + reviews("b", 10, 5, None, 0) + reviews("c", 10, 4, 1, 0)
        + reviews("d", -1, 50, 1, 0) + ['{"review_id": null, "business_id": "c", "date": "2026-04-11 00:00:00"}', "{broken"],
        reviews("a", 11, 5, 4, 1) + reviews("b", 9, 4, 3, 1) + reviews("b", 0, 40, 3, 1),
        [],
        reviews("c", 10, 1, 3, 3) + reviews("a", 12, 4, 1, 3),
    ]
    for n, lines in enumerate(waves):
        rows = [(f"feed-{n:02}", i, line) for i, line in enumerate(lines, 1)]
        land_review_lines(spark.createDataFrame(rows, "file string, line_no int, line string"), ws.path("landing"))
        run_available(start_review_bursts(spark, ws.path("landing"), ws.path("state"), START))
        seen.append({(r["business_id"], (r["first_day"] - START).days, (r["last_day"] - START).days, r["n_reviews"],
                      r["mean_stars"]) for r in reported_bursts(spark, ws.path("state")).collect()})
    assert seen[0] == {("a", 10, 10, 6, 1.0), ("b", 10, 10, 5, None)}
    assert seen[1] == seen[2] == {("a", 10, 11, 11, 26 / 11), ("b", 0, 0, 40, 3.0)}
    assert seen[3] == seen[2] | {("c", 10, 10, 5, 1.4)}
