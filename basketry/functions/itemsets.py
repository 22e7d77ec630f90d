"""Itemset expressions: canonical order, containment, subsets and text forms.

An itemset is always an ``array<string>`` sorted ascending in binary string
order, so a one-item set is ``['12']`` and never the string ``'12'``.
Arrays compare element by element, which is the report order: ``['100']``
before ``['98']`` and ``['a', 'b']`` before ``['a!', 'b']``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a saved itemset line: items as Python string literals joined by ", ".
ITEM_SEPARATOR = "', '"
# An item is single-quoted, or double-quoted when it holds a single quote.
QUOTED_ITEM_PATTERN = "('[^']*'|\"[^\"]*\")"


def canonical(itemset: Column) -> Column:
    """Distinct items in ascending binary order."""
    return F.array_sort(F.array_distinct(itemset))


def contains_all(items: Column, itemset: Column) -> Column:
    """True when the basket ``items`` holds every element of ``itemset``."""
    return F.size(F.array_except(itemset, items)) == 0


def drop_one_subsets(itemset: Column) -> Column:
    """All subsets with one item removed, as an array of arrays (order kept)."""
    return F.transform(itemset, lambda _, i: F.filter(itemset, lambda __, j: j != i))


def text_safe(itemset: Column) -> Column:
    """False when an item holds a quote or backslash the text forms cannot carry."""
    return ~F.exists(itemset, lambda x: x.contains("'") | x.contains("\\"))


def render_items(itemset: Column) -> Column:
    """``'a', 'b'`` form of a saved itemset line (items in array order)."""
    return F.concat(F.lit("'"), F.array_join(itemset, ITEM_SEPARATOR), F.lit("'"))


def render_tuple(itemset: Column) -> Column:
    """``('a')`` or ``('a', 'b')``: the report form of an itemset."""
    return F.concat(F.lit("("), render_items(itemset), F.lit(")"))


def require_text_safe(itemset: Column, rendered: Column) -> Column:
    """``rendered``, or a task failure when the itemset is not text safe."""
    return F.when(text_safe(itemset), rendered).otherwise(
        F.raise_error(F.concat(F.lit("item with a quote or backslash cannot be written as text: "),
                               F.array_join(itemset, ", ")))
    )


def strip_line_end(line: Column) -> Column:
    """Remove one final carriage return, then trailing spaces and tabs."""
    return F.regexp_replace(drop_final_cr(line), "[ \\t]+$", "")


def drop_final_cr(line: Column) -> Column:
    """Remove exactly one final carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def parse_items(text: Column) -> Column:
    """Items of one saved itemset line, enclosing quotes removed, in line order."""
    tokens = F.regexp_extract_all(text, F.lit(QUOTED_ITEM_PATTERN), 1)
    return F.transform(tokens, lambda t: F.substring(t, F.lit(2), F.length(t) - 2))
