"""Plan shape: mining and matching stay in the JVM and never fall back to nested-loop joins."""

from __future__ import annotations

import contextlib
import io

from basketry.operators.counting import match_itemsets, pair_counts
from basketry.operators.mining import _extended
from basketry.plans import erasure, extraction, parsing
from basketry.sources.storage import Workspace
from tests.helpers import baskets_of

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_containment_join_is_an_equi_join(spark):
    baskets = baskets_of(spark, "u1: a b c; u2: a b; u3: c")
    itemsets = spark.createDataFrame([(["a", "b"],), (["c"],)], "itemset array<string>")
    plan = _plan(match_itemsets(baskets, "user_id", itemsets))
    assert not any(word in plan for word in FORBIDDEN), plan


def test_pair_counting_plan(spark):
    plan = _plan(pair_counts(baskets_of(spark, "u1: a b c; u2: a b"), "user_id", 1))
    assert not any(word in plan for word in FORBIDDEN), plan
    assert "HashAggregate" in plan


def test_scans_are_pruned_and_filtered(spark, small_dir):
    from basketry.plans.common import review_pairs, state_businesses

    rows = extraction.extract_interactions(review_pairs(spark, small_dir), state_businesses(spark, small_dir))
    plan = _plan(rows)
    assert "ReadSchema: struct<user_id:string,business_id:string>" in plan
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,NV)" in plan


def test_raw_line_parsers_use_no_python(spark, small_dir):
    for job in (parsing.parse_interaction_lines, parsing.parse_review_lines):
        plan = _plan(job(spark, small_dir))
        assert not any(word in plan for word in FORBIDDEN), plan
    assert Workspace(spark, "t-plan").root


def test_growing_itemsets_shuffle_basket_rows(spark):
    state = spark.createDataFrame([("u1", 1, ["a"]), ("u1", 1, ["b"])], "user_id string, _ms long, prefix array<string>")
    items = spark.createDataFrame([("u1", "a"), ("u1", "b")], "user_id string, _next string")
    grown = _extended(state, items, ["user_id"], ["_ms"])
    assert [tuple(row) for row in grown.collect()] == [(1, ["a", "b"], "u1")]
    assert "BroadcastHashJoin" not in _plan(grown)


def test_erasure_finds_owners_once(spark, small_dir, monkeypatch):
    plans, without_users = [], erasure.without_users

    def spied(rows, users):
        left = without_users(rows, users)
        plans.append(_plan(left))
        return left

    monkeypatch.setattr(erasure, "without_users", spied)
    erasure.erase_users(spark, small_dir)
    reviews, *lines = plans
    assert reviews.count("ReadSchema") == 2, "the reviews and the users are read once each"
    assert len(lines) == 3 and all("owners:array<string>" in plan for plan in lines)
