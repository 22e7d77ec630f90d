"""Statistics of whole texts as built-in column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
_BREAKS = "\t\n\v\f\r"
_SPACES = " " + _BREAKS


def _without(text: Column, characters: str, instead: str = "") -> Column:
    return reduce(lambda out, c: F.replace(out, F.lit(c), F.lit(instead)), characters, text)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_without(text, characters))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated(words: Column) -> Column:
    """Words in three-word windows that the text holds twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the positions
    found are sorted again, and each adds the words it doesn't share with the
    next.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("at")))
    twice = lambda rows: F.filter(
        rows, lambda row, i: (F.get(rows, i - 1)["h"] == row["h"]) | (F.get(rows, i + 1)["h"] == row["h"]))
    positions = _bound(F.sort_array(windows), lambda rows: F.sort_array(F.transform(twice(rows), lambda row: row["at"])))
    covered = _bound(positions, lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n))
    return F.when(F.size(words) >= 3, covered).otherwise(F.lit(0).cast("long"))


def text_statistics(text: str | Column) -> dict[str, Column]:
    """Counts by name; words are runs without ASCII white space, and a null text has none.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` words in repeated three-word windows, first ones
    included.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    spaced = _without(text, _BREAKS, " ")
    words = F.filter(F.split(spaced, " "), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    of_words = _bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated(w).alias("repeated")))
    return {
        "of_words": of_words,
        "word_chars": F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "n_dup_lines": _bound(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))).cast("long"),
        "n_exclamations": _count(text, "!").cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }
