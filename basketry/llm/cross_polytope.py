"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A rotation flips signs and applies the Hadamard transform three times; the
hash is the axis of the largest coordinate, with its sign. A table joins two
rotations' hashes into a bucket, and each vector also enters the buckets of
its second choices (multiprobe). Vectors meeting in a bucket are compared by
exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.blocks import anchors, compared, dealt
from basketry.llm.components import connected_components
from basketry.llm.workers import ship_package
from basketry.sources.storage import Workspace

THRESHOLD = 0.93
TABLES = 8
PACK_ROWS = 4096
_PAIRS = 50_000
_PROBES = ((0, 0), (0, 1), (1, 0))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, whose length is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        halves = rows.reshape(n, -1, 2, step)
        rows = np.concatenate((halves[:, :, :1] + halves[:, :, 1:], halves[:, :, :1] - halves[:, :, 1:]), axis=2)
        rows = rows.reshape(n, width)
        step *= 2
    return rows


def _two_choices(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The nearest and the second nearest signed axis of each row after one rotation."""
    for flips in signs:
        rows = hadamard(rows * flips)
        rows /= np.sqrt(rows.shape[1])
    size = np.abs(rows)
    best = np.argpartition(-size, 1, axis=1)[:, :2]
    line = np.arange(len(rows))[:, None]
    best = np.take_along_axis(best, np.argsort(-size[line, best], axis=1), axis=1)
    return 2 * best + (rows[line, best] < 0)


def bucket_keys(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Bucket keys (vectors x tables x probes) of unit vectors; keys of different tables differ."""
    width = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(5).choice([-1.0, 1.0], size=(tables, 2, 3, width))
    keys = np.empty((len(vectors), tables, len(_PROBES)), dtype=np.uint64)
    for table in range(tables):
        first, second = (_two_choices(padded, signs[table, n]).astype(np.uint64) for n in (0, 1))
        for probe, (a, b) in enumerate(_PROBES):
            keys[:, table, probe] = (np.uint64(table) << np.uint64(48)) + first[:, a] * np.uint64(2 * width) + second[:, b]
    return keys


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _first_shared(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of rows of ``keys`` (rows x tables x probes), the smallest key that both hold."""
    found = np.empty(len(a), dtype=np.int64)
    for start in range(0, len(a), _PAIRS):
        part = slice(start, start + _PAIRS)
        left, right = keys[a[part]], keys[b[part]]
        same = (left[:, :, :, None] == right[:, :, None, :]).any(axis=3)
        found[part] = np.where(same, left, np.iinfo(np.int64).max).min(axis=(1, 2))
    return found


def _verified(threshold: float, tables: int):
    def verify(table: pa.Table) -> pa.Table:
        """Links within each bucket of a pack; a pair that shares several buckets counts in the first."""
        frame = table.to_pandas()
        out = []
        for (key, left, right), part in frame.groupby(["key", "left", "right"], sort=False):
            if len(part) < 2:
                continue
            vectors, ids, copies = unit(part["embedding"]), part["vec_id"].to_numpy(), part["copies"].to_numpy()
            linked = (vectors @ vectors.T >= threshold) & compared(part["block"].to_numpy())
            a, b = np.nonzero(linked)
            if len(a):
                keys = np.stack(part["keys"].to_numpy()).reshape(len(part), tables, -1)
                here = _first_shared(keys, a, b) == key
                n_links = np.bincount(a[here], weights=copies[b[here]], minlength=len(part)).astype(np.int64)
                out.append(pd.DataFrame({"vec_id": ids, "n_links": n_links, "anchor": anchors(ids, linked)}))
        found = pd.concat(out) if out else pd.DataFrame({"vec_id": [], "n_links": [], "anchor": []}, dtype="int64")
        return pa.Table.from_pandas(found, preserve_index=False)

    return verify


def similar_vectors(vectors: DataFrame, workspace: Workspace, threshold: float = THRESHOLD,
                    tables: int = TABLES) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Only vectors of equal, non-null ``label`` and equal length are compared.
    Null or empty vectors, zero vectors and those with null or non-finite
    parts link with nothing. Equal vectors are compared once and count as
    copies. ``vec_id`` names a vector; other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
                        & F.exists("embedding", lambda x: x != 0))
    classes = workspace.save(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")),
        "classes")

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, part in frame.groupby(frame["embedding"].map(len)):
                keys = bucket_keys(unit(part["embedding"]), tables).reshape(len(part), -1)
                own = part["label"].to_numpy().astype(np.uint64) * np.uint64(1_000_003) + np.uint64(width)
                spread = (keys ^ (own[:, None] * _MIX)).view(np.int64)
                yield part[["vec_id", "copies", "embedding"]].assign(keys=list(spread))

    keyed = workspace.save(
        classes.select(F.col("class_id").alias("vec_id"), "label", "copies", "embedding").mapInPandas(
            hashed, "vec_id long, copies long, embedding array<float>, keys array<long>"), "keyed")
    entries = keyed.select("vec_id", F.explode(F.array_distinct("keys")).alias("key"))
    sizes = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members, total = workspace.save_counted(dealt(entries.join(sizes, "key"), F.col("n"), "vec_id"), "members")
    packs = F.pmod(F.xxhash64("key", "left", "right"), F.lit(1 + total // PACK_ROWS))
    checked = workspace.save(
        members.join(keyed, "vec_id").withColumn("pack", packs).groupBy("pack")
        .applyInArrow(_verified(threshold, tables), "vec_id long, n_links long, anchor long"), "links")
    links = checked.groupBy("vec_id").agg(F.sum("n_links").alias("linked"))
    groups = connected_components(
        checked.where("vec_id <> anchor").select(F.col("vec_id").alias("a"), F.col("anchor").alias("b")),
        workspace.child("groups"))
    found = (classes.join(links, classes["class_id"] == links["vec_id"], "left")
             .join(groups, classes["class_id"] == groups["node"], "left")
             .select("label", "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "class_id").alias("component_id")))
    return (rows.join(found, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
