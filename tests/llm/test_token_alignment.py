"""Token alignment against a plain double loop, on texts made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from basketry.llm.text_jobs import BYTE_TOKENIZER, PIECE_MODEL, read_vocabulary
from basketry.llm.token_alignment import alignment_statistics, gallop, token_aligner, token_groups
from basketry.sources.storage import Workspace
from tests.llm.test_tokens import TEXTS, random_texts

DOCS = list(enumerate(TEXTS + random_texts(150) + [" " * 60_000 + "x", "lower▁line"])) + [(500, None), (2 ** 60 + 1, "a b"),
                                                                                           (7, "twice"), (7, "twice")]


@pytest.fixture(scope="module")
def vocabularies():
    return read_vocabulary(BYTE_TOKENIZER), read_vocabulary(PIECE_MODEL)


def spans(tokens):
    stops = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *stops], stops))


def expected_text(aligner, text):
    """(first ids, second ids, groups, links), by comparing every token with every other."""
    first = aligner.bytewise.encode(f" {text}", add_special_tokens=False).ids
    second = aligner.pieces.encode(text)
    cut = [[v.tokens[i] for i in ids] for v, ids in ((aligner.first, first), (aligner.second, second))]
    if not text or any(b"".join(tokens) != f" {text}".encode() for tokens in cut):
        return [], [], "", []
    a, b = map(spans, cut)
    common = sorted({end for _, end in a} & {end for _, end in b})
    groups = [[",".join(str(n) for n, (_, end) in zip(ids, side) if low < end <= high)
               for ids, side in ((first, a), (second, b))] for low, high in zip([0, *common], common)]
    links, start = [], 0
    for n, (low, high) in zip(first, a):
        while b[start][1] <= low:
            start += 1
        at = start
        while at < len(b) and b[at][0] < high:
            links.append((n, second[at]))
            at += 1
    return first, second, ";".join("|".join(group) for group in groups), links


def test_statistics_equal_a_double_loop(spark, vocabularies):
    short = [(n, text) for n, text in DOCS if len(text or "") < 5000]
    docs = spark.createDataFrame(short, "doc_id long, text string").repartition(3)
    found = Counter(map(tuple, alignment_statistics(docs, *vocabularies, Workspace(spark, "alignment")).collect()))
    rows = [(n, *expected_text(token_aligner(*vocabularies), text or "")) for n, text in short]
    counts = Counter(link for *_, links in rows for link in links)
    best: Counter = Counter()
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    assert found == Counter(
        (n, len(first), len(second), groups.count("|"), len(links),
         sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for n, first, second, groups, links in rows)


def test_groups_as_text(spark, vocabularies):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    found = {r["doc_id"]: r["token_groups"] for r in token_groups(docs, *vocabularies).collect()}
    aligner = token_aligner(*vocabularies)
    for n, text in DOCS:
        if len(text or "") < 5000:
            assert found[n] == expected_text(aligner, text or "")[2]
        else:
            assert found[n].count("|") == found[n].count(";") + 1


def test_no_documents(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment_statistics(docs, *vocabularies, Workspace(spark, "alignment")).count() == 0


def test_gallop_finds_first_value_not_below():
    choose = np.random.default_rng(4)
    for size in (1, 2, 7, 500):
        within = np.unique(choose.integers(0, 4 * size, size))
        ends = np.unique(choose.integers(0, within[-1] + 1, size))
        guess = choose.integers(0, len(within), len(ends))
        assert gallop(ends, within, guess).tolist() == np.searchsorted(within, ends).tolist()
