"""Cleaning, deduplication, mixing and labelling, against brute force and hand-written results on made-up rows."""

from __future__ import annotations

import math
import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import languages
from basketry.llm.components import connected_components
from basketry.llm.cross_polytope import similar_vectors
from basketry.llm.languages import LanguageModel, _labeller, fit_languages, label_languages, viterbi
from basketry.llm.quality_rules import judged_texts
from basketry.llm.shingle_join import ngram_hashes, one_of_each_group, similar_texts
from basketry.llm.site_lines import drop_boilerplate
from basketry.llm.source_mix import mixed_documents, mixture
from basketry.llm.web_archive import read_archives, write_archives
from basketry.llm.workers import releasing
from basketry.sources.storage import Workspace

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def linked_groups(nodes, links):
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in nodes}


def near_copies(seed: int = 1):
    """Texts of random words, some changed in a few places, with odd rows among them."""
    choose = random.Random(seed)
    texts = []
    for _ in range(30):
        words = [f"w{choose.randint(0, 5000)}" for _ in range(choose.choice([3, 8, 60, 200]))]
        texts.append(" ".join(words))
        for _ in range(choose.choice([0, 0, 3, 12])):
            changed = list(words)
            for _ in range(choose.choice([0, 1, 1, 2, 6])):
                changed[choose.randrange(len(changed))] = "new"
            texts.append(choose.choice([" ", "\n"]).join(changed))
    return [*enumerate(texts + ["", " \n", "one", "one", "a b c d e " * 3000])] + [(9000, None)]


def test_similar_texts_equal_brute_force(spark):
    rows = near_copies()
    grams = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in grams for b in grams
             if a < b and grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    degree = Counter(node for link in links for node in link)
    groups = linked_groups(grams, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit(1))
    found = similar_texts(docs, Workspace(spark, "t-similar")).collect()
    assert {r["doc_id"]: (r["n_links"], r["group_id"]) for r in found} == {n: (degree[n], groups[n]) for n in grams}
    assert len(found) == len(rows)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)] + [(5000, 5000), (1, 0)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "t-parts")).collect()}
    assert found == linked_groups({n for link in links for n in link}, links)


def test_similar_vectors_equal_brute_force(spark):
    generate = np.random.default_rng(2)
    rows = []
    for group in range(12):
        centre = generate.normal(size=16)
        for _ in range(6):
            rows.append((len(rows), (centre + generate.normal(size=16) * 0.22).astype(np.float32).tolist(), group % 3))
    rows += [(100, rows[0][1], 0), (101, rows[0][1], 1), (102, rows[0][1], None), (103, None, 0), (104, [0.0] * 16, 0),
             (105, [float("nan")] * 16, 0), (106, [None] * 16, 0), (107, [], 0), (108, [1.0, 2.0], 0)]
    usable = {n: (np.array(v, dtype=float), label) for n, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, (v, x) in usable.items() for b, (w, y) in usable.items()
             if a < b and x == y and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93]
    degree, groups = Counter(n for link in links for n in link), linked_groups([r[0] for r in rows], links)
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"),
                            Workspace(spark, "t-vectors")).collect()
    assert links and {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        n: (degree[n], groups[n]) for n, _, _ in rows}


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(n, f"menu\nstory {n}\n\nmenu", "big") for n in range(20)] + [(n, f"story {n}", "big") for n in range(20, 60)]
    rows += [(100 + n, "menu\nshort", "small") for n in range(4)] + [(200 + n, f"menu\nnote {n}", None) for n in range(5)]
    rows += [(300, None, "big"), (301, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_lines", F.lit("clash"))
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in
             drop_boilerplate(docs, Workspace(spark, "t-lines")).collect()}
    assert found[3] == ("story 3\n", 4, 2) and found[30] == ("story 30", 1, 0)
    assert found[100] == ("menu\nshort", 2, 0) and found[204] == ("note 4", 2, 1)
    assert found[300] == (None, 0, 0) and found[301] == ("", 1, 0) and len(found) == len(rows)
    assert found[0] == ("menu\nstory 0\n\nmenu", 4, 0) and found[200] == ("menu\nnote 0", 2, 0)


def test_copied_articles_are_no_boilerplate(spark):
    article = "\n".join(f"sentence {n} of the article" for n in range(8))
    rows = [(n, article, "copies") for n in range(20)] + [(n, f"menu\nstory {n}", "copies") for n in range(20, 60)]
    rows += [(100 + n, f"{article}\nseen {n} times", "near") for n in range(20)]
    rows += [(120 + n, f"story {n}", "near") for n in range(40)]
    rows += [(None, f"menu\nnote {n}", "no ids") for n in range(10)]
    found = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                             Workspace(spark, "t-copies")).collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    assert all(texts[n] == article for n in range(20)) and texts[20] == "menu\nstory 20" and texts[59] == "story 59"
    assert texts[100] == rows[60][1] and all(texts[100 + n] == f"seen {n} times" for n in range(1, 20))
    assert sorted(r["n_dropped"] for r in found if r["source"] == "no ids") == [0] + [1] * 9


def test_boilerplate_of_one_section_of_a_site(spark):
    rows = [(n, f"story {n}\nsection notice" if n < 14 else f"story {n}\nshared by few" if n < 20 else f"story {n}", "site")
            for n in range(200)]
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), Workspace(spark, "t-section")).collect()}
    assert found == {n: f"story {n}" if 0 < n < 14 else text for n, text, _ in rows}


def test_mix_meets_its_targets(spark):
    choose = random.Random(4)
    rows = [(n, "w " * min(4000, int(choose.expovariate(0.01))), choose.choice(["a", "b", "c", "c", "c", None]))
            for n in range(600)] + [(900, None, "a"), (901, "tiny source", "d"), (902, "", "empty")]
    found = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                            Workspace(spark, "t-mix")).collect()
    source, words = {n: s for n, _, s in rows}, {n: len((t or "").split()) for n, t, _ in rows}
    totals = Counter()
    for n, size in words.items():
        totals[source[n]] += size
    weight = {"a": 5, "b": 2, "c": 1, "d": 5, "empty": 2, None: 1}
    level, capped = 0.0, set()
    for _ in range(9):
        free = [s for s in totals if s not in capped]
        level = (sum(totals.values()) - sum(3 * totals[s] for s in capped)) / sum(weight[s] for s in free)
        capped |= {s for s in free if weight[s] * level > 3 * totals[s]}
    taken = Counter()
    for r in found:
        s = source[r["doc_id"]]
        assert r["size"] == words[r["doc_id"]] and r["source_size"] == totals[s] and r["taken"] <= 3 * r["size"]
        assert r["target"] == pytest.approx(3 * totals[s] if s in capped else weight[s] * level)
        taken[s] += r["taken"]
        if totals[s] > 1000:
            assert abs(sum(q["taken"] for q in found if source[q["doc_id"]] == s) - r["target"]) <= 0.01 * r["target"]
    assert len(found) == len(rows)
    for s in totals:
        rates = {r["size"]: r["rate"] for r in found if source[r["doc_id"]] == s}
        tilts = [math.log(rate) / size for size, rate in rates.items() if size and rate < 3]
        assert not tilts or max(tilts) - min(tilts) <= 1e-9
        assert sum(r["size"] * r["rate"] for r in found if source[r["doc_id"]] == s) == pytest.approx(
            next(r["target"] for r in found if source[r["doc_id"]] == s), rel=1e-5)


def test_documents_without_an_id_of_their_own_are_kept(spark):
    text = lambda n: " ".join(f"w{n}x{i}" for i in range(30))
    rows = [(1, text(1), "a"), (1, text(2), "a"), (1, text(2), "a"), (None, text(3), "a"), (None, text(4), None), (5, text(1), "a"),
            (None, text(2), "a"), (6, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = one_of_each_group(docs, Workspace(spark, "t-one"))
    assert Counter(map(tuple, kept.collect())) == Counter({*rows[:5], rows[7]})
    mixed = Counter(map(tuple, mixture(docs.where("source is not null"), Workspace(spark, "t-mixture"), (1,)).collect()))
    assert mixed == Counter(row for row in rows if row[2])


def test_languages_of_mixed_texts(spark):
    rows = [(n, text, lang) for n, (text, lang) in enumerate(
        [("the cat sat on the mat and looked at the birds", "en"), ("le chat regarde les oiseaux dans la rue", "fr"),
         ("кошка смотрит на птиц во дворе", "ru")] * 20)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(0, "the cat looked"), (1, "les oiseaux"), (2, None), (3, "12 34 ²!"), (4, "Кошка"), (5, "漢字"), (6, ""),
             (8, "the cat 漢字漢字漢字"), (7, "the cat sat on the mat and looked " + "le chat regarde les oiseaux dans la rue " * 3)]
    found = {r["doc_id"]: r for r in label_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[n]["lang_pred"] for n in (0, 1, 2, 3, 4, 6, 7)] == ["en", "fr", "und", "und", "ru", "und", "fr"]
    assert found[5]["lang_pred"] in model.languages and all(0 <= r["score"] <= 1 for r in found.values())
    assert found[5]["score"] == 0 and found[8]["lang_pred"] == "en" and found[8]["score"] == 0.5
    assert [s["lang"] for s in found[7]["spans"]] == ["en", "fr"]
    nothing = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in label_languages(
        spark.createDataFrame(asked, "doc_id long, text string"), nothing).collect()} == {"und"}


def test_pipeline_rejects_texts_in_unknown_scripts(spark):
    rows = [(n, f"the story number {n} is about the house", "en", "s", 1) for n in range(20)]
    rows += [(100, "漢字 漢字漢字", None, "s", 1), (101, "the house 漢字漢字漢字漢字漢字", None, "s", 1)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert {r["doc_id"] for r in kept} == set(range(20))


def test_viterbi_equals_enumeration():
    from itertools import product

    scores = np.random.default_rng(1).normal(size=(9, 3)).astype(np.float32) * 3
    found, start = viterbi(scores, np.array([6, 2, 1]), 2.5), 0
    for n in (6, 2, 1):
        part = scores[start:start + n]
        best = max(product(range(3), repeat=n),
                   key=lambda p: sum(part[i, x] for i, x in enumerate(p)) - 2.5 * sum(a != b for a, b in zip(p, p[1:])))
        assert tuple(found[start:start + n]) == best
        start += n


def test_quality_rules_learn_a_planted_fault(spark):
    choose = random.Random(5)
    word = lambda: "".join(choose.choices("abcdefghij", k=5))
    rows, labels = [], []
    for n in range(400):
        low = n % 5 == 0
        rows.append((n, " ".join(word() + ("##" if low else "") for _ in range(80))))
        labels.append((n, 0 if low else 1, 0))
    rows += [(900, None), (901, "a b c " * 40), (902, "short\nshort\n \n"), (903, "x y z\nx y z")]
    found = {r["doc_id"]: r for r in judged_texts(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([*labels, (5000, 1, 1), (3, None, 0)], "doc_id long, quality int, toxic int"),
        Workspace(spark, "t-quality")).collect()}
    assert all(found[n]["kept"] == bool(n % 5) for n in range(400))
    statistics = lambda n: tuple(found[n][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words"))
    assert statistics(900) == (0, 0, 0, 0) and statistics(901) == (120, 120, 0, 120)
    assert statistics(902) == (2, 10, 1, 0) and statistics(903) == (6, 6, 1, 6)
    unlabelled = judged_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                              spark.createDataFrame([], "doc_id long, quality int, toxic int"), Workspace(spark, "t-q0"))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_archives_round_trip(spark):
    rows = [(1, "http://a/1", "same"), (2, None, "same"), (3, "http://a/ 3\n", "same"), (4, "u", None), (5, "u", ""),
            (6, "é", "é\r\n\r\n" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    found = {r["record_id"].rpartition(":")[2]: r for r in
             read_archives(spark, write_archives(pages, Workspace(spark, "t-warc"))).collect()}
    kinds = {n: (r["record_type"], (r["refers_to"] or "").rpartition(":")[2], r["payload_bytes"]) for n, r in found.items()}
    assert kinds == {"1": ("revisit", "3", 4), "2": ("revisit", "3", 4), "3": ("response", "", 4),
                     "4": ("revisit", "5", 0), "5": ("response", "", 0), "6": ("response", "", 300_000)}
    assert all(r["verified"] for r in found.values()) and found["6"]["payload"].decode() == rows[5][2]


def test_pipeline_on_odd_documents(spark):
    texts = [f"the story number {n} is about the house and the garden of neighbour {n * 7} in the town {n * 11}"
             for n in range(40)]
    rows = [(n, text, "en", f"s{n % 3}", len(text)) for n, text in enumerate(texts)]
    rows += [(100, texts[0], "en", "s0", None), (101, None, None, None, None), (102, "", "en", "s1", 0), rows[1],
             (103, "word " * 20_000, None, None, 5)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for frame in (docs, docs.limit(0)):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            columns = frame.columns
            frame = Workspace(spark, "t-pipeline").save(stage(spark, frame, ""), f"stage-{number}")
            assert number == len(corpus_pipeline.STAGES) - 1 or frame.columns == columns
            if number == 2 and frame.count():
                ids = [r["doc_id"] for r in frame.collect()]
                assert len(ids) == len(set(ids)) and not {100, 101, 102} & set(ids)


def test_pipeline_keeps_one_of_many_near_copies(spark):
    """20 near copies among 60 pages leave one whole article; short articles under a common menu all stay."""
    words = lambda seed, n: " ".join(random.Random(seed).choices([f"word{i}" for i in range(3000)], k=n))
    article, menu = "\n".join(words(n, 12) for n in range(20)), "\n".join(words(100 + n, 10) for n in range(12))
    rows = [(n, f"{article}\nseen {n} times", "en", "copies", 0) for n in range(20)]
    rows += [(n, words(n, 200), "en", "copies", 0) for n in range(20, 60)]
    rows += [(n, f"{menu}\n{words(n, 15)}", "en", "menus", 0) for n in range(100, 140)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    cleaned = Workspace(spark, "t-stubs").save(corpus_pipeline.without_boilerplate(spark, docs, ""), "cleaned")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_near_duplicates(spark, cleaned, "").collect()}
    copies = [text for n, text in left.items() if n < 20]
    assert len(copies) == 1 and copies[0].startswith(article)
    assert set(range(20, 60)) | set(range(100, 140)) <= set(left)


def test_languages_may_be_renamed(spark):
    """A second model of equal texts and other names must not answer with the first one's."""
    asked = spark.createDataFrame([(1, "the cat looked")], "doc_id long, text string").coalesce(1)
    for name in ("en", "anglais"):
        rows = [(n, text, lang) for n, (text, lang) in enumerate([("the cat sat on the mat", name), ("le chat dort", "fr")] * 20)]
        model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        assert label_languages(asked, model).first()["lang_pred"] == name


def test_words_are_remembered_for_one_task_alone():
    model = LanguageModel(["en"], np.zeros((1 << 15, 1), dtype=np.float32), np.ones((30, 1), dtype=bool))
    seen = []

    def task(frames):
        labeller = _labeller(model)
        for texts in frames:
            labeller.label(texts)
            seen.append(weakref.ref(_labeller(model)))
            yield len(labeller.places)

    assert list(releasing(task)(iter([["some words"], ["more words"]]))) == [2, 3]
    assert [labeller() for labeller in seen] == [None, None]
    labeller = weakref.ref(_labeller(model))
    ngram_hashes(["some words"])
    assert labeller() is None


def test_remembered_words_stay_within_their_limit(monkeypatch):
    monkeypatch.setattr(languages, "MAX_WORDS", 100)
    model = LanguageModel(["a", "b"], np.random.default_rng(5).normal(size=(1 << 15, 2)).astype(np.float32),
                          np.ones((len(languages._SCRIPT_NAMES), 2), dtype=bool))
    labeller = languages.Labeller(model)
    for prefix in "xyx":
        texts = [" ".join(f"{prefix}{a}{b}" for b in "abcdefghij") for a in "klmnopq"]
        assert labeller.label(texts) == languages.Labeller(model).label(texts)
        assert len(labeller.places) == len(labeller.scores) <= 100
