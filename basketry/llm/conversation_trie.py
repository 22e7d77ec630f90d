"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns. Equal sequences are found by a
128-bit hash that a running sum extends turn by turn, so texts are hashed where
they are read and never shuffled. A node is named by its depth and the smallest
conversation that passes through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.subtree_totals import subtree_totals
from basketry.sources.storage import Workspace

WORD = r"[^\x20\x09-\x0D]+"
# Ids of ended conversations are joined to text in pieces of at most this many.
PIECE_IDS = 4096
_LOW = 0xFFFFFFFF


def _openings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, words, key, above, ended): every conversation's first 0, 1, 2, ... turns."""
    named = turns.where(F.col("conv_id").isNotNull())
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    digest = F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said).cast("binary"))
    rows = named.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("said"), "turn",
                        digest.alias("digest"), F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    ids = named.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col("conv_id").isNotNull())
                              .select(F.col("conv_id").cast("long").alias("conv_id")))
    starts = ids.distinct().select("conv_id", F.lit(0).alias("said"), F.lit(0).alias("words"))
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "digest")
    placed = (rows.unionByName(starts, allowMissingColumns=True)
              .withColumn("depth", F.row_number().over(order) - 1)
              .withColumn("ended", F.lead("said").over(order).isNull()))
    halves = []
    for seed in (1, 2):
        whole = F.xxhash64(F.lit(seed), "depth", "digest")
        halves += [whole.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(whole, 32)]
    hashed = placed.select("*", *[F.when(F.col("said") == 1, h).otherwise(F.lit(0)).alias(f"h{i}")
                                  for i, h in enumerate(halves)])
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = hashed.select("*", *[F.sum(f"h{i}").over(running).alias(f"k{i}") for i in range(4)])
    return summed.select("conv_id", "depth", "words", "ended", F.struct(*[f"k{i}" for i in range(4)]).alias("key"),
                         F.struct(*[(F.col(f"k{i}") - F.col(f"h{i}")).alias(f"k{i}") for i in range(4)]).alias("above"))


def _hash_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined pieces of each (depth, key); rows of one key follow each other."""
    current, digest = None, None
    for frame in frames:
        done = []
        for depth, key, piece in zip(frame["depth"], frame["key_text"], frame["piece"]):
            if (depth, key) != current:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = (depth, key), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
        yield pd.DataFrame(done, columns=["depth", "key_text", "ends_sha256"])
    if current:
        yield pd.DataFrame([(*current, digest.hexdigest())], columns=["depth", "key_text", "ends_sha256"])


def _end_digests(openings: DataFrame) -> DataFrame:
    """(depth, key_text, ends_sha256) of the ids, in ascending order, of the conversations that end at a node.

    Ids are sorted and written as text in bounded pieces by many tasks; only
    the hash itself runs over a node's pieces one after the other.
    """
    piece = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = (openings.where("ended")
              .groupBy("depth", F.to_json("key").alias("key_text"), F.floor(F.col("conv_id") / PIECE_IDS).alias("part"))
              .agg(piece.alias("piece")))
    return (pieces.repartition("depth", "key_text").sortWithinPartitions("depth", "key_text", "part")
            .select("depth", "key_text", "piece")
            .mapInPandas(_hash_runs, "depth int, key_text string, ends_sha256 string"))


def conversation_trie(turns: DataFrame, workspace: Workspace, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening, from the empty one (``depth`` 0) to whole conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; conversations
    run by ``turn``, null first, and turns of equal number in a fixed order. A
    null role or text is empty. Repeated rows are turns of their own, rows
    without a ``conv_id`` are left out, other columns ignored.
    ``conversations`` may name further ``conv_id`` without turns. No
    conversation at all gives no rows.

    Columns: ``conv_id`` (smallest conversation with this opening), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words of turns below that needn't be read again) and
    ``ends_sha256`` (hash of the ids of conversations without further turns).
    """
    openings = workspace.save(_openings(turns, conversations), "openings")
    groups = workspace.save(
        openings.groupBy("depth", "key", "above", "words")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "groups")
    root = groups.where("depth = 0").select("conv_id").first()
    root_id = F.lit(root["conv_id"] if root else None).cast("long")

    parents = (groups.where("depth > 0")
               .select((F.col("depth") + 1).alias("depth"), F.col("key").alias("above"),
                       F.col("conv_id").alias("parent_conv_id")))
    deeper = groups.where("depth > 1").join(parents, ["depth", "above"])
    first = groups.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, root_id))
    named = workspace.save(
        deeper.unionByName(first).select(
            F.struct("depth", "conv_id").alias("node"), "key", "n_convs", "parent_conv_id",
            F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"),
                                                F.col("parent_conv_id").alias("conv_id"))).alias("parent"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "nodes")
    children = (named.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = workspace.save(
        named.join(children, "node", "left").fillna(0, ["n_children"])
        .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(0)), "tree")

    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"], workspace)
    ends = _end_digests(openings)
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, "node")
            .withColumn("depth", F.col("node.depth")).withColumn("key_text", F.to_json("key"))
            .join(ends, ["depth", "key_text"], "left")
            .select(F.col("node.conv_id").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
                    "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
