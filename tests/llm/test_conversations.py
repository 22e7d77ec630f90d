"""Conversation trie and subtree totals against plain Python, on turns and trees made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from basketry.llm.conversation_trie import conversation_trie
from basketry.llm.subtree_totals import subtree_totals
from basketry.sources.storage import Workspace

TURNS = "conv_id long, turn int, role string, text string, depth string, node int"


def expected_trie(rows, more_ids=()):
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in said.items()}
    whole |= {conv: whole.get(conv, []) for conv in more_ids}
    members = defaultdict(list)
    for conv, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = {}
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(bool(m) and m[:-1] == node for m in members),
            len(leaves), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest())
    return found


def trie_rows(spark, rows, more_ids=None):
    turns = spark.createDataFrame([(*row, "other", 1) for row in rows], TURNS).repartition(3)
    ids = None if more_ids is None else spark.createDataFrame([(c,) for c in more_ids], "conv_id long")
    return {(r["conv_id"], r["depth"]): tuple(r)[2:]
            for r in conversation_trie(turns, Workspace(spark, "trie"), ids).collect()}


def test_trie_equals_brute_force(spark):
    choose = random.Random(5)
    rows = [(conv, turn, choose.choice("ab"), choose.choice(["hi there", "hi"]))
            for conv in range(60) for turn in range(choose.randint(1, 5))]
    rows += [(conv, turn, "user", f"turn {turn}") for conv in (100, 200, 201) for turn in range(12)]
    rows += [(300, None, None, None), (300, 1, "user", ""), (301, 1, "user", ""), (301, 1, "user", ""),
             (None, 1, "user", "nobody's"), (2 ** 60 + 1, 1, "a", "hi")]
    assert trie_rows(spark, rows, [7, 400, 401, None]) == expected_trie(rows, [7, 400, 401])


def test_no_conversation_gives_no_rows(spark):
    assert trie_rows(spark, []) == {}
    assert list(trie_rows(spark, [], [5])) == [(5, 0)]


@pytest.mark.parametrize("parent_of", [
    lambda n, choose: n - 1,
    lambda n, choose: 0,
    lambda n, choose: choose.randrange(n),
    lambda n, choose: n - 1 if n % 20 else 0,
], ids=["chain", "star", "random", "long arms"])
def test_subtree_totals(spark, parent_of):
    choose, size = random.Random(9), 120
    parents = [None] + [parent_of(n, choose) for n in range(1, size)]
    totals = [n * n for n in range(size)]
    for n in reversed(range(1, size)):
        totals[parents[n]] += totals[n]
    nodes = spark.createDataFrame([(n, parents[n], parents.count(n), n * n) for n in range(size)],
                                  "node int, parent int, n_children int, amount int")
    found = subtree_totals(nodes, ["amount"], Workspace(spark, "totals"))
    assert dict(map(tuple, found.collect())) == dict(enumerate(totals))
