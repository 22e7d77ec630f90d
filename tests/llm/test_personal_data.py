"""Personal-data spans against plain Python. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from basketry.llm.personal_data import CARD, EMAIL, IP, PHONE, personal_data, written_spans
from basketry.sources.storage import Workspace

FORMATS = {
    EMAIL: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", IP: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    CARD: r"[0-9]([ -]?[0-9])+", PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = ["a@b.c", "x_y.z@mail-1.example.com", "@", ".", "_", " ", "\n", "é", "🙂", "1.2.3.4", "300.1.1.1", "00255.0.0.1",
             "4111 1111 1111 1111", "4111111111111112", "-", "+1 (555) 010-0199", "+", "12", "+49 30 0", "(", "b.c"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def valid(kind: int, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {EMAIL: lambda: True, IP: lambda: all(int(part) < 256 for part in value.split(".")),
            CARD: lambda: 14 <= len(digits) <= 19 and luhn(digits), PHONE: lambda: 10 <= len(digits) <= 15}[kind]()


def expected(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), kind, m.end()) for kind, pattern in FORMATS.items()
                  for m in re.finditer(pattern, text or "") if valid(kind, m.group()))


def found_in(spark, texts, workspace="personal-data"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = personal_data(docs.selectExpr("*", "'other' AS row", "1 AS kind"), Workspace(spark, workspace))
    return {r["doc_id"]: ([tuple(s) for s in r["checked"]], [tuple(s) for s in r["spans"]]) for r in rows.collect()}


def test_checked_formats_equal_plain_patterns(spark):
    choose = random.Random(8)
    texts = ["".join(choose.choices(FRAGMENTS, k=choose.randint(1, 12))) for _ in range(400)]
    texts += [None, "", "a" * 5000, "7" * 5000, "1." * 5000, "a@" * 5000, "+1" + " " * 5000]
    found = found_in(spark, texts)
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        assert found[n][0] == expected(text), text
        assert set(found[n][0]) <= set(found[n][1])


def test_model_adds_numbers_that_a_neighbour_hides(spark):
    """A strict phone match runs on into a following number and fails; plain order numbers stay untouched."""
    choose = random.Random(2)
    number = lambda: f"({choose.randint(200, 999)}) 555-{choose.randint(1000, 9999)}"
    texts = [f"Please call +1 {number()} today." for _ in range(300)]
    texts += [f"Order {choose.randint(10 ** 8, 10 ** 10)} was sent." for _ in range(300)]
    hidden = f"Please call +1 {number()} 20245 times."
    found = found_in(spark, [*texts, hidden])
    assert all(found[n][1] == found[n][0] for n in range(600))
    assert found[600] == ([], [(12, PHONE, 29)])


def test_very_long_texts(spark):
    """Runs of one sort of character, each long enough to expose quadratic matching or deep recursion."""
    runs = ["a" * 1_000_000, "7" * 1_000_000, "7 " * 500_000, "1." * 100_000, "a@" * 300_000, "+1" + " " * 1_000_000]
    found = found_in(spark, runs)
    assert [len(found[n][0]) for n in range(len(runs))] == [0, 0, 0, 25_000, 0, 0]


@pytest.mark.parametrize("texts", [[], ["nothing here"], ["a@b.c"]])
def test_without_examples_nothing_is_added(spark, texts):
    assert all(checked == spans for checked, spans in found_in(spark, texts).values())


def test_spans_as_text(spark):
    rows = spark.createDataFrame([([(0, EMAIL, 5), (7, PHONE, 20)],), ([],)], "spans array<struct<start int, kind int, end int>>")
    assert [r[0] for r in rows.select(written_spans(rows["spans"])).collect()] == ["email:0:5,phone:7:20", ""]
