"""Similarity join of texts on word n-grams: MinHash banding, then exact verification.

Texts with the same words form a class, of which one member is compared.
Bands of MinHash values bring similar texts together; the number of bands
follows from the rows of a band and the recall wanted at the threshold. Texts
connected by shared bands are then compared on their full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.blocks import anchors, compared, dealt
from basketry.llm.components import connected_components
from basketry.llm.workers import kept_tool, releasing, ship_package, text_slices
from basketry.operators.ordering import with_rank
from basketry.sources.storage import Workspace

NGRAM_WORDS = 5
THRESHOLD = 0.8
BAND_ROWS = 6
RECALL = 0.9995
MAX_WORDS = 200_000
_COLUMN_BLOCK = 8192
_BREAKS = "\t\n\v\f\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def band_count(threshold: float, rows: int, recall: float) -> int:
    """Bands needed for a pair at ``threshold`` to share one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def _words(text: str) -> list[str]:
    for character in _BREAKS:
        text = text.replace(character, " ")
    return [word for word in text.split(" ") if word]


def ngram_hashes(texts: Iterable[str], size: int = NGRAM_WORDS) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Hashes of all texts' word n-grams in a row, how many each text has, and a hash of each text's words in order.

    A text of fewer words than ``size`` has one n-gram of all its words; a
    text without words has none.
    """
    word_hashes = kept_tool("word hashes", WordHashes)
    if len(word_hashes) > MAX_WORDS:
        word_hashes.clear()
    out, counts, whole = [], [], []
    for text in texts:
        row = _words(text)
        hashes = np.fromiter(map(word_hashes.__getitem__, row), dtype=np.uint64, count=len(row))
        width = min(size, len(row))
        n = len(row) - width + 1 if row else 0
        total = np.full(n, len(row) if 0 < len(row) < size else 0, dtype=np.uint64)
        for i in range(width):
            total = _mixed(total + hashes[i:i + n])
        out.append(total)
        counts.append(n)
        whole.append(xxhash.xxh3_128_digest(hashes.tobytes()))
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64), np.array(counts, dtype=np.int64), whole


def band_hashes(grams: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes (texts x bands) of texts that all have n-grams."""
    starts = np.cumsum(counts) - counts
    numbers = np.random.default_rng(11).integers(1, 2**63, size=(bands, rows, 2), dtype=np.uint64)
    table = np.empty((len(counts), bands), dtype=np.uint64)
    for band in range(bands):
        total = np.full(len(counts), band, dtype=np.uint64)
        for factor, offset in numbers[band]:
            least = np.minimum.reduceat(grams * (factor | np.uint64(1)) + offset, starts)
            total = _mixed(total + least)
        table[:, band] = total
    return table.view(np.int64)


def signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """(``doc_id``, ``words``: hash of all words in order, ``bands``) of every text with a word."""

    @releasing
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(frames):
            grams, counts, words = ngram_hashes(part["text"], size)
            some = counts > 0
            if some.any():
                table = band_hashes(grams, counts[some], bands, rows)
                yield pd.DataFrame({"doc_id": part["doc_id"][some],
                                    "words": [row for row, n in zip(words, counts, strict=True) if n],
                                    "bands": list(table)})

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, words binary, bands array<long>")


def _verified(threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        """Links of each text with the others of its two blocks, by the exact similarity of their n-gram sets."""
        frame = table.select(["class_id", "copies", "block", "grams"]).to_pandas().drop_duplicates("class_id")
        ids, copies = frame["class_id"].to_numpy(), frame["copies"].to_numpy()
        sets = [np.frombuffer(row, dtype=np.uint64) for row in frame["grams"]]
        sizes = np.array([len(row) for row in sets])
        _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = held > 1
        number = np.cumsum(shared) - 1
        line, keep = np.repeat(np.arange(len(sets)), sizes), shared[column]
        line, column = line[keep], number[column[keep]]
        order = np.argsort(column, kind="stable")
        line, column = line[order], column[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for start in range(0, int(shared.sum()), _COLUMN_BLOCK):
            part = slice(*np.searchsorted(column, [start, start + _COLUMN_BLOCK]))
            matrix = np.zeros((len(sets), _COLUMN_BLOCK), dtype=np.float32)
            matrix[line[part], column[part] - start] = 1
            common += matrix @ matrix.T
        union = sizes[:, None] + sizes[None, :] - common
        linked = (common >= threshold * union - 1e-6) & compared(frame["block"].to_numpy())
        return pa.table({"class_id": pa.array(ids, pa.int64()), "n_links": pa.array(linked @ copies, pa.int64()),
                         "anchor": pa.array(anchors(ids, linked), pa.int64())})

    return verify


def similar_texts(docs: DataFrame, workspace: Workspace, threshold: float = THRESHOLD, size: int = NGRAM_WORDS,
                  rows: int = BAND_ROWS, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``group_id``.

    Two documents are linked if the Jaccard similarity of their n-gram sets
    reaches ``threshold``. ``class_id`` is the smallest document with the same
    words, ``n_links`` counts linked documents, copies included, and
    ``group_id`` is the smallest document reachable by links. Null texts and
    texts without words link with nothing. Ids name documents; equal rows may
    repeat and count as copies. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = workspace.save(signatures(docs, size, band_count(threshold, rows, recall), rows), "signatures")
    classes = workspace.save(
        signed.groupBy("words").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"),
                                    F.first("bands").alias("bands")), "classes")
    banded = classes.select("class_id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("class_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    met = (banded.join(heads, "band").where("class_id <> head")
           .select(F.col("class_id").alias("a"), F.col("head").alias("b")))
    candidates = connected_components(met, workspace.child("candidates"))
    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"))
    members = workspace.save(
        candidates.join(sizes, "component")
        .join(classes.select(F.col("class_id").alias("node"), "copies"), "node")
        .select(F.col("node").alias("doc_id"), "component", "n", "copies"), "members")

    @releasing
    def gram_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(frames):
            grams, counts, _ = ngram_hashes(part["text"], size)
            ends = np.cumsum(counts)
            yield part.drop(columns="text").assign(
                grams=[np.unique(grams[end - n:end]).tobytes() for end, n in zip(ends, counts, strict=True)])

    sets = docs.join(members, "doc_id").mapInPandas(
        gram_sets, "doc_id long, component long, n long, copies long, grams binary").withColumnRenamed(
        "doc_id", "class_id")
    checked = workspace.save(
        dealt(sets, F.col("n"), "class_id").groupBy("component", "left", "right")
        .applyInArrow(_verified(threshold), "class_id long, n_links long, anchor long"), "links")
    links = checked.groupBy("class_id").agg(F.sum("n_links").alias("linked"))
    groups = connected_components(
        checked.where("class_id <> anchor").select(F.col("class_id").alias("a"), F.col("anchor").alias("b")),
        workspace.child("groups")).select(F.col("node").alias("class_id"), "component")
    found = classes.join(links, "class_id", "left").join(groups, "class_id", "left").select(
        "words", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("group_id"))
    alone = docs.where(F.length(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", "")) == 0).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.col("doc_id").alias("group_id"))
    return (signed.select("doc_id", "words").join(found, "words")
            .select("doc_id", "class_id", "n_links", "group_id").unionByName(alone))


def one_of_each_group(docs: DataFrame, workspace: Workspace, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of :func:`similar_texts`.

    Rows that share their id, or have none, are compared like any others: each
    different text of an id is numbered as a document of its own, in the order
    of ids, those without an id last.

    The numbers to take out are written first; where their size allows, Spark
    joins them without moving texts.
    """
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    numbers = with_rank(hashed.select("doc_id", "_text_hash").distinct(), [F.col("doc_id").asc_nulls_last(), "_text_hash"],
                        workspace, "numbers", "_number")
    different = hashed.dropDuplicates(["doc_id", "_text_hash"])
    numbered = workspace.save(
        different.join(numbers, different["doc_id"].eqNullSafe(numbers["doc_id"])
                       & (different["_text_hash"] == numbers["_text_hash"])).select(*(different[c] for c in docs.columns), "_number"),
        "numbered")
    found = similar_texts(numbered.select(F.col("_number").alias("doc_id"), "text"), workspace, threshold)
    others = workspace.save(found.where("group_id <> doc_id").select(F.col("doc_id").alias("_number")), "others")
    return numbered.join(others, "_number", "left_anti").select(*docs.columns)
