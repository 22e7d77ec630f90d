"""Language identification of mixed-language texts.

A word's script narrows the languages it may belong to, and its letter
trigrams score them. Viterbi decoding with a penalty for each switch then
labels runs of words; a text's language is that of most of its letters. All
texts of a batch are decoded together, one word of each at a time.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.workers import kept_tool, releasing, ship_package, text_slices

UNDETERMINED = "und"
MAX_TRAINING_DOCS = 20_000
SWITCH_PENALTY = 12.0
MAX_WORDS = 200_000
_FEATURES = 1 << 15
_WORD = re.compile(r"[^\W\d_]+")
# First code points of Unicode's script ranges, each up to the next entry.
_SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1800, "Mongolian"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3130, "Hangul"),
    (0x31F0, "Kana"), (0x3400, "Han"), (0xAC00, "Hangul"), (0xF900, "Han"), (0xFB50, "Arabic"), (0x20000, "Han"),
)
_SCRIPT_STARTS = np.array([start for start, _ in _SCRIPTS])
_SCRIPT_NAMES = sorted({name for _, name in _SCRIPTS})
_SCRIPT_NUMBERS = np.array([_SCRIPT_NAMES.index(name) for _, name in _SCRIPTS])


class LanguageModel(NamedTuple):
    """``trigrams`` (features x languages) holds log shares, ``scripts`` whether a language uses a script."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def _has_letter(word: str) -> bool:
    return word[0].isalpha() or any(map(str.isalpha, word))


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram features of all words in a row, how many each word has, and the words' scripts."""
    padded = "".join(f" {word.lower()} " for word in words)
    codes = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    counts = np.array([len(word.lower()) for word in words], dtype=np.int64)
    grams = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * 2_654_435_761 % (1 << 32) >> 17
    starts = np.cumsum(counts + 2) - counts - 2
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    scripts = _SCRIPT_NUMBERS[np.searchsorted(_SCRIPT_STARTS, codes[starts + 1], side="right") - 1]
    return grams[np.repeat(starts, counts) + within], counts, scripts


def fit_languages(docs: DataFrame, lang_col: str = "lang", max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang_col`` of about ``max_docs`` documents at most, chosen by a hash of ``doc_id``.

    What reaches the driver is one count per language and feature.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select("doc_id", "text", F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    share = min(1.0, max_docs / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    @releasing
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for part in text_slices(frames):
            for lang, texts in part.groupby("lang")["text"]:
                seen = Counter(word for text in texts for word in _WORD.findall(text) if _has_letter(word))
                if not seen:
                    continue
                features, counts, scripts = word_features(list(seen))
                times = np.fromiter(seen.values(), dtype=np.float64, count=len(seen))
                total = totals.setdefault(lang, np.zeros(_FEATURES + len(_SCRIPT_NAMES)))
                total[:_FEATURES] += np.bincount(features, np.repeat(times, counts), _FEATURES)
                total[_FEATURES:] += np.bincount(scripts, times, len(_SCRIPT_NAMES))
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "feature": some, "n": total[some].astype(np.int64)})

    counts = (sample.mapInPandas(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((_FEATURES + len(_SCRIPT_NAMES), len(languages)))
    table[counts["feature"], np.searchsorted(languages, counts["lang"]) if len(counts) else []] = counts["n"]
    trigrams, scripts = table[:_FEATURES] + 0.5, table[_FEATURES:]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
                         scripts >= 0.01 * scripts.sum(axis=0) + 1e-9)


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every row of ``scores`` (words x labels), for texts of falling ``lengths`` in a row.

    Each change of label within a text costs ``penalty``.
    """
    starts = np.cumsum(lengths) - lengths
    total = np.zeros((len(lengths), scores.shape[1]), dtype=np.float32)
    came = np.empty(scores.shape, dtype=np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    for step in range(steps):
        n = active[step]
        at, state = starts[:n] + step, total[:n]
        best = state.argmax(axis=1)
        switched = state[np.arange(n), best][:, None] - penalty
        came[at] = np.where(state >= switched, own, best[:, None])
        np.maximum(state, switched, out=state)
        state += scores[at]
    labels = np.empty(len(scores), dtype=np.int16)
    label = total.argmax(axis=1).astype(np.int16)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = label[:n]
        label[:n] = came[at, label[:n]]
    return labels


class Labeller:
    """Applies a model; scores of words seen before are kept."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)), dtype=np.float32)
        self.known = np.zeros(0, dtype=bool)

    def learn(self, words: list[str]) -> None:
        features, counts, scripts = word_features(words)
        scores = np.add.reduceat(self.model.trigrams[features], np.cumsum(counts) - counts, axis=0)
        scores -= scores.max(axis=1, keepdims=True)
        allowed = self.model.scripts[scripts]
        scores[~allowed & allowed.any(axis=1, keepdims=True)] -= 1000
        self.places.update(zip(words, range(len(self.scores), len(self.scores) + len(words)), strict=True))
        self.scores = np.concatenate((self.scores, scores))
        self.known = np.concatenate((self.known, allowed.any(axis=1)))

    def label(self, texts: list[str]) -> tuple[list[str], list[float], list[list[tuple[str, int]]]]:
        """Each text's language, the share of its letters in it, and its runs as (language, words).

        Letters of words whose script no language uses are in no language.
        """
        languages = self.model.languages
        cut = [[word for word in _WORD.findall(text) if _has_letter(word)] if languages else [] for text in texts]
        found = {word for words in cut for word in words}
        new = found - self.places.keys()
        if len(self.places) + len(new) > MAX_WORDS:
            self.clear()
            new = found
        if new:
            self.learn(list(new))
        names, shares, runs = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[] for _ in texts]
        order = sorted((n for n, words in enumerate(cut) if words), key=lambda n: -len(cut[n]))
        if not order:
            return names, shares, runs
        lengths = np.array([len(cut[n]) for n in order])
        words = [word for n in order for word in cut[n]]
        places = np.fromiter(map(self.places.__getitem__, words), dtype=np.int64, count=len(words))
        labels = viterbi(self.scores[places], lengths, SWITCH_PENALTY)
        letters = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        text_of = np.repeat(np.arange(len(order)), lengths)
        by_language = np.bincount(text_of * len(languages) + labels, letters * self.known[places], len(order) * len(languages))
        by_language = by_language.reshape(len(order), -1)
        best = by_language.argmax(axis=1)
        share = by_language.max(axis=1) / np.bincount(text_of, letters)
        change = np.flatnonzero(np.diff(text_of, prepend=-1) | np.diff(labels, prepend=-1))
        for at, size in zip(change.tolist(), np.diff(change, append=len(labels)).tolist(), strict=True):
            runs[order[text_of[at]]].append((languages[labels[at]], size))
        for n, language, part in zip(order, best.tolist(), share.tolist(), strict=True):
            names[n], shares[n] = languages[language], part
        return names, shares, runs


def _labeller(model: LanguageModel) -> Labeller:
    """The labeller of a model, with the words scored earlier in the same task."""
    return kept_tool(("labeller", zlib.crc32(pickle.dumps(model))), lambda: Labeller(model))


def language_of(model: LanguageModel):
    """A column function of a text: ``lang_pred``, ``score`` and ``spans`` as in :func:`label_languages`."""
    budget = 8_000_000 // max(4, len(model.languages))

    @F.pandas_udf("lang_pred string, score double, spans array<struct<lang string, n_words int>>")
    @releasing
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = _labeller(model)
        for texts in batches:
            parts = [labeller.label(part["text"].tolist())
                     for part in text_slices([pd.DataFrame({"text": texts})], budget=budget)]
            names, shares, runs = ([value for part in parts for value in part[n]] for n in range(3))
            yield pd.DataFrame({"lang_pred": names, "score": np.array(shares, dtype=np.float64),
                                "spans": [[{"lang": a, "n_words": n} for a, n in row] for row in runs]})

    return label.asNondeterministic()


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` and ``spans``, from its text alone.

    ``score`` is the share of the text's letters in the predicted language,
    ``spans`` its runs of one language with their number of words. Words in a
    script that no language of the model uses count as letters of none, so a
    text of such words alone has a language of the model with score 0. Null texts
    and those without a letter are ``und`` with score 0, as is every text if
    the model knows no language. Repeated ids keep their rows.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", language_of(model)("text").alias("found")).select("doc_id", "found.*")
