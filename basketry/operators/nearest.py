"""The items with the largest inner products for every user, without scoring every pair.

Users are dealt into groups, and each group reads all items as a stream. Users
that point the same way are searched together: an item is scored for them only
if its length and its direction allow it to beat the worst that one of them
has found so far. So nothing is lost, whatever the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.workers import ship_package

GROUP_USERS = 65_536
TOGETHER = 256
_PIECE = 2048
_PACKED = 64
_FOUND = "user_no int, item_no int, score float, rank int"


class Together:
    """Users with similar directions and the ``k`` best items found for each."""

    def __init__(self, users: np.ndarray, vectors: np.ndarray, known: list[np.ndarray], k: int):
        self.users, self.k = users, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.units = vectors / np.where(self.lengths > 0, self.lengths, 1)[:, None]
        self.centre = self.units.mean(axis=0)
        self.radius = np.linalg.norm(self.units - self.centre, axis=1).max()
        self.known = np.sort(np.concatenate([self._keys(np.full(len(items), row), items) for row, items in enumerate(known)]))
        self.least = np.full(len(users), -np.inf, dtype=np.float32)
        self.rows, self.items = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.scores = np.zeros(0, dtype=np.float32)

    @staticmethod
    def _keys(rows: np.ndarray, items: np.ndarray) -> np.ndarray:
        return (rows.astype(np.int64) << 32) + items

    def search(self, items: np.ndarray, vectors: np.ndarray, near: np.ndarray, lengths: np.ndarray) -> None:
        """Take in items, given their products with the centre and their lengths; the most promising come first."""
        reach = near + self.radius * lengths + 1e-5 * lengths
        open_ = np.flatnonzero(reach >= self.least.min())
        if len(open_) > _PIECE:
            first = np.argpartition(near[open_], -_PIECE)[-_PIECE:]
            self._score(items[open_[first]], vectors[open_[first]])
            open_ = np.delete(open_, first)
        for start in range(0, len(open_), _PIECE):
            part = open_[start:start + _PIECE]
            part = part[reach[part] >= self.least.min()]
            if len(part):
                self._score(items[part], vectors[part])

    def _score(self, items: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.units @ vectors.T
        least = self.least
        if np.isneginf(least).any():
            order = np.argsort(items)
            owner, item = self.known >> 32, self.known & 0xFFFFFFFF
            place = order[np.minimum(np.searchsorted(items, item, sorter=order), len(items) - 1)]
            met = items[place] == item
            scores[owner[met], place[met]] = -np.inf
            if len(items) > self.k:
                least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        hits = np.flatnonzero(scores >= least[:, None])
        if not len(hits):
            return
        rows, columns = np.divmod(hits, len(items))
        found, values = items[columns], scores.ravel()[hits]
        keys = self._keys(rows, found)
        if len(self.known):
            place = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
            new = self.known[place] != keys
            rows, found, values = rows[new], found[new], values[new]
        rows, found, values = (np.concatenate(both) for both in (
            (self.rows, rows), (self.items, found), (self.scores, values)))
        order = np.lexsort((found, -values, rows))
        rows = rows[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = rank < self.k
        self.rows, self.items, self.scores = rows[kept], found[order][kept], values[order][kept]
        full = rank[kept] == self.k - 1
        self.least[self.rows[full]] = self.scores[full]

    def best(self) -> pa.RecordBatch:
        rank = np.arange(len(self.rows)) - np.searchsorted(self.rows, self.rows) + 1
        scale = np.where(self.lengths > 0, self.lengths, 1)[self.rows]
        columns = (self.users[self.rows].astype(np.int32), self.items.astype(np.int32),
                   (self.scores * scale).astype(np.float32), rank.astype(np.int32))
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["user_no", "item_no", "score", "rank"])


def alike(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers in sets of at most ``size``, halved again and again where their directions differ most."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-30)[:, None]
    waiting, done = [np.arange(len(vectors))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        order = np.argpartition(units[rows, units[rows].var(axis=0).argmax()], len(rows) // 2)
        waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def _lists(column: pa.Array) -> list[np.ndarray]:
    return np.split(column.flatten().to_numpy(), column.offsets.to_numpy()[1:-1] - column.offsets[0].as_py())


def best_products(users: DataFrame, items: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """(user_no, item_no, score, rank): each user's ``k`` best items that ``known`` doesn't hold for the user.

    ``users`` and ``items`` have ``id`` and ``features``, ``known`` has
    ``user_no`` and ``item_no``. Equal scores rank by item. A task holds one
    group of users and one batch of items at a time.
    """
    spark = users.sparkSession
    ship_package(spark)
    n_groups = max(2 * spark.sparkContext.defaultParallelism, -(-users.count() // GROUP_USERS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting, sets = None, [], []
        for batch in batches:
            marks = batch.column("group").to_numpy() * 2 + batch.column("is_item").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                part, (here, is_item) = batch.slice(start, end - start), divmod(int(marks[start]), 2)
                if here != group:
                    yield from (together.best() for together in sets)
                    group, waiting, sets = here, [], []
                values = part.column("features").flatten().to_numpy()
                if not is_item:
                    waiting.append((_lists(part.column("numbers")), values))
                    continue
                if waiting:
                    numbers = [row for rows, _ in waiting for row in rows]
                    vectors = np.concatenate([found for _, found in waiting]).reshape(len(numbers), -1)
                    sets = [Together(np.array([numbers[n][0] for n in rows]), vectors[rows],
                                     [numbers[n][1:] for n in rows], k) for rows in alike(vectors, TOGETHER)]
                    waiting = []
                if sets:
                    found = part.column("numbers").flatten().to_numpy().astype(np.int64)
                    vectors = values.reshape(len(found), -1)
                    lengths = np.linalg.norm(vectors, axis=1)
                    for together in sets:
                        together.search(found, vectors, vectors @ together.centre, lengths)
        yield from (together.best() for together in sets)

    seen = known.groupBy(F.col("user_no").alias("id")).agg(F.collect_list("item_no").alias("seen"))
    asked = users.join(seen, "id", "left").select(
        F.pmod(F.hash("id"), F.lit(n_groups)).alias("group"), F.lit(False).alias("is_item"),
        F.concat(F.array("id"), F.coalesce("seen", F.array().cast("array<int>"))).alias("numbers"), "features")
    packed = items.groupBy((F.col("id") / _PACKED).cast("int").alias("pack")).agg(
        F.collect_list(F.struct("id", "features")).alias("rows"))
    offered = packed.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group"), F.lit(True).alias("is_item"),
        F.col("rows.id").alias("numbers"), F.flatten("rows.features").alias("features"))
    return (asked.unionByName(offered).repartitionById(n_groups, "group").sortWithinPartitions("group", "is_item")
            .mapInArrow(search, _FOUND))
