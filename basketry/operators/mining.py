"""Frequent-itemset miners: level-wise A-Priori, two-phase SON and FP-Growth.

All three take baskets with a sorted, distinct ``items`` array and return
``(itemset, size, support)`` rows, itemsets sorted in binary string order.

The level-wise routine keeps one row per basket and frequent prefix. Each
level joins the basket's frequent items to extend the prefix by one item,
counts the extensions with a partial-then-final aggregate, keeps those that
meet their threshold and semi-joins the rows to them. Only frequent prefixes
grow, so no basket ever enumerates its full power set, and no chunk, group or
basket needs to fit in one task. Every level is written below the job's
workspace, which cuts the lineage and gives adaptive execution exact sizes for
its joins.

Thresholds may differ by group (a chunk, a state, a year): the group columns
join the aggregation key and each row carries its group's threshold. SON
phase 1 is the chunked case; phase 2 reruns the routine over all baskets,
counting only phase-1 candidates. By default SON mines each chunk with
FP-Growth and verifies all candidates in one containment-join pass; the
level-wise forms of both phases remain available.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.thresholds import check_min_support, fpgrowth_fraction, scaled_threshold
from basketry.operators.baskets import assign_chunks, chunk_sizes
from basketry.operators.counting import count_support
from basketry.sources.storage import Workspace

ITEMSETS = T.StructType([
    T.StructField("itemset", T.ArrayType(T.StringType())),
    T.StructField("size", T.IntegerType()),
    T.StructField("support", T.LongType()),
])
CANDIDATES = T.StructType([
    T.StructField("itemset", T.ArrayType(T.StringType())),
    T.StructField("size", T.IntegerType()),
])


def _save_level(workspace: Workspace, k: int, counted: DataFrame, ext: DataFrame | None,
                groups: list[str], keys: list[str], carry: dict[str, str]) -> tuple[DataFrame, DataFrame | None, bool]:
    """Write level ``k`` and the rows that extend it in one job.

    ``counted`` holds the itemsets meeting their threshold; ``ext`` the
    per-basket rows ``(*keys, itemset, *carry)`` of this level. The rows
    whose itemset is frequent become the next state.
    Both go to one table partitioned by ``kind``; the semi join reads the
    level aggregate inside the same job, and adaptive execution broadcasts
    it when its measured size allows. Emptiness is read from the written
    files (a partition with no rows has no folder), so no counting job runs.
    """
    level_rows = counted.select(F.lit("level").alias("kind"), *keys, "itemset", "support",
                                *[F.lit(None).cast(t).alias(c) for c, t in carry.items()])
    parts = level_rows
    if ext is not None:
        state_rows = (ext.join(counted.select(*groups, "itemset"), [*groups, "itemset"], "left_semi")
                      .select(F.lit("state").alias("kind"), *keys, "itemset",
                              F.lit(None).cast("long").alias("support"), *carry))
        parts = level_rows.unionByName(state_rows)
    target = workspace.path(f"level-{k}")
    parts.write.mode("overwrite").partitionBy("kind").parquet(target)
    saved = workspace.spark.read.schema(parts.schema).parquet(target)
    level = saved.where(F.col("kind") == "level").select(*groups, "itemset", "support")
    found = bool(level.inputFiles())
    state = None
    if ext is not None and found:
        state = saved.where(F.col("kind") == "state").select(*keys, F.col("itemset").alias("prefix"), *carry)
        if not state.inputFiles():
            state = None
    return level, state, found


def _extended(state: DataFrame, items: DataFrame, basket: list[str], keys: list[str]) -> DataFrame:
    """Each basket's prefixes with one larger item of the same basket added.

    Both sides hold rows of every basket, so they are shuffled: a table that
    just passes for small would otherwise go through the driver at every level.
    """
    joined = state.join(items.hint("merge"), basket)
    return (joined.where(F.col("_next") > F.element_at("prefix", -1))
            .select(*keys, F.array_append("prefix", F.col("_next")).alias("itemset"), basket[0]))


def frequent_levels(
    baskets: DataFrame,
    workspace: Workspace,
    *,
    key_col: str,
    min_support: int | None = None,
    threshold_col: str | None = None,
    group_cols: tuple[str, ...] | list[str] = (),
    max_size: int | None = None,
    restrict_to: DataFrame | None = None,
) -> DataFrame:
    """All itemsets held by at least their threshold of baskets, of every size.

    ``baskets`` has ``key_col``, ``items`` and any ``group_cols``. The
    threshold is ``min_support`` for all baskets, or the per-row
    ``threshold_col`` (constant within a group). ``restrict_to`` limits
    counting to the given itemsets (closed under subsets), and ``max_size``
    stops after that size. Returns ``(*group_cols, itemset, size, support)``.

    A state row is one basket and frequent prefix. It grows by joining the
    basket's frequent items on the basket key, so the rows of one enormous
    basket spread over tasks like any others.
    """
    groups = list(group_cols)
    if threshold_col is None:
        threshold = F.lit(check_min_support(min_support)).cast("long")
    else:
        threshold = F.col(threshold_col).cast("long")
    keys = [*groups, "_ms"]
    base = baskets.where(F.size("items") > 0).select(key_col, *groups, threshold.alias("_ms"), "items")

    allowed = None
    if restrict_to is not None:
        allowed = restrict_to.select("itemset", F.size("itemset").alias("_k"))

    def keep_allowed(df: DataFrame, k: int) -> DataFrame:
        if allowed is None:
            return df
        side = allowed.where(F.col("_k") == k).select("itemset")
        return df.join(side, "itemset", "left_semi")

    def counted(ext: DataFrame) -> DataFrame:
        return (ext.groupBy(*keys, "itemset").agg(F.count(F.lit(1)).alias("support"))
                .where(F.col("support") >= F.col("_ms")))

    grow = max_size is None or max_size > 1
    singles = keep_allowed(base.select(key_col, *keys, F.explode("items").alias("item"))
                           .select(key_col, *keys, F.array("item").alias("itemset")), 1)
    level_1 = counted(singles)

    carry = {key_col: baskets.schema[key_col].dataType.simpleString()}
    dealt = singles.repartition(key_col, "itemset") if grow else None
    level, state, _ = _save_level(workspace, 1, level_1, dealt, groups, keys, carry)
    items = None if state is None else state.select(key_col, *groups, F.col("prefix")[0].alias("_next"))

    levels = [level]
    k = 2
    while state is not None:
        ext = keep_allowed(_extended(state, items, [key_col, *groups], keys), k)
        last = max_size is not None and k >= max_size
        level, state, found = _save_level(workspace, k, counted(ext), None if last else ext, groups, keys, carry)
        if not found:
            break
        levels.append(level)
        k += 1

    result = reduce(DataFrame.unionByName, levels)
    return result.select(*groups, "itemset", F.size("itemset").cast("int").alias("size"),
                         F.col("support").cast("long").alias("support"))


def apriori(baskets: DataFrame, min_support: int, workspace: Workspace, *, key_col: str,
            max_size: int | None = None) -> DataFrame:
    """A-Priori: every itemset held by at least ``min_support`` baskets."""
    return frequent_levels(baskets, workspace, key_col=key_col, min_support=min_support, max_size=max_size)


def son_candidates(baskets: DataFrame, min_support: int, workspace: Workspace, *, key_col: str,
                   n_chunks: int = 2, max_size: int | None = None,
                   local_miner: str = "fpgrowth", chunk_col: str | None = None,
                   known_chunk_sizes: dict[int, int] | None = None) -> tuple[DataFrame, dict]:
    """SON phase 1: itemsets frequent within at least one chunk at its scaled threshold.

    Chunks come from the md5 of the basket key, so they do not depend on
    physical partitioning; chunk ``c`` with ``n_c`` of ``N`` baskets uses
    the threshold ``ceil(n_c * s / N)``. Each chunk is mined by FP-Growth
    (``local_miner="fpgrowth"``, the chunks as concurrent Spark jobs) or all chunks at once by the level-wise
    routine with the chunk in the grouping key (``"levelwise"``, also used
    when ``max_size`` bounds the itemset size). Returns the distinct
    candidates ``(itemset, size)`` and ``{chunk_id: (n_baskets, local_support)}``.
    A caller may instead name an integer ``chunk_col`` of the baskets, and
    may pass ``known_chunk_sizes`` (baskets per non-empty md5 chunk, as
    counted while the baskets were written) to save a pass over them.
    """
    check_min_support(min_support)
    if chunk_col is None:
        chunked = assign_chunks(baskets, key_col, n_chunks)
    else:
        chunked = baskets.withColumn("chunk_id", F.col(chunk_col).cast("int"))
    sizes = known_chunk_sizes if known_chunk_sizes is not None and chunk_col is None else chunk_sizes(chunked)
    n_total = sum(sizes.values())
    chunks = {c: (n, scaled_threshold(n, n_total, min_support)) for c, n in sorted(sizes.items())}
    if not n_total:
        return baskets.sparkSession.createDataFrame([], CANDIDATES), chunks
    if local_miner == "fpgrowth" and max_size is None:
        def mine_chunk(chunk):
            c, (n, t) = chunk
            return fpgrowth(chunked.where(F.col("chunk_id") == c), t, workspace.child(f"chunk-{c}"),
                            n_baskets=n).select("itemset", "size")

        with ThreadPoolExecutor(max_workers=len(chunks)) as pool:
            found = list(pool.map(mine_chunk, chunks.items()))
        local = reduce(DataFrame.unionByName, found)
    else:
        lookup = F.create_map(*[F.lit(v) for c, (_, t) in chunks.items() for v in (c, t)])
        chunked = chunked.withColumn("_local_support", F.element_at(lookup, F.col("chunk_id")))
        local = frequent_levels(chunked, workspace.child("phase1"), key_col=key_col,
                                threshold_col="_local_support", group_cols=["chunk_id"], max_size=max_size)
    candidates = workspace.save(local.select("itemset", "size").distinct(), "candidates")
    return candidates, chunks


def son(baskets: DataFrame, min_support: int, workspace: Workspace, *, key_col: str, n_chunks: int = 2,
        max_size: int | None = None, local_miner: str = "fpgrowth",
        verify: str = "containment", chunk_col: str | None = None,
        known_chunk_sizes: dict[int, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Two-phase SON: chunk-local candidates, then their exact support over all baskets.

    Phase 2 is one pass over all baskets: with ``verify="containment"`` each
    candidate is matched to the baskets that contain it by the anchored
    containment join and counted; with ``"levelwise"`` the level-wise
    routine reruns over all baskets counting only candidates (closed under
    subsets). Returns ``(candidates, frequent)``.
    """
    candidates, _ = son_candidates(baskets, min_support, workspace, key_col=key_col,
                                   n_chunks=n_chunks, max_size=max_size, local_miner=local_miner,
                                   chunk_col=chunk_col, known_chunk_sizes=known_chunk_sizes)
    if not candidates.inputFiles():
        return candidates, baskets.sparkSession.createDataFrame([], ITEMSETS)
    if verify == "containment":
        counted = count_support(baskets, key_col, candidates.select("itemset"))
        frequent = workspace.save(counted.where(F.col("support") >= F.lit(min_support)), "frequent")
        return candidates, frequent
    frequent = frequent_levels(baskets, workspace.child("phase2"), key_col=key_col, min_support=min_support,
                               restrict_to=candidates, max_size=max_size)
    return candidates, frequent


def fpgrowth(baskets: DataFrame, min_support: int, workspace: Workspace,
             num_partitions: int | None = None, n_baskets: int | None = None) -> DataFrame:
    """FP-Growth (Spark ML's parallel FP-Growth) with an absolute support count.

    The count becomes the fraction ``(s - 0.5) / N``, which FP-Growth rounds
    back up to exactly ``s``; zero baskets or ``s > N`` give an empty result.
    ``n_baskets`` may be passed when the caller already counted them.
    Items inside each itemset are sorted, as FP-Growth emits them in tree
    order. The result is written once so that later actions do not mine again.
    """
    from pyspark.ml.fpm import FPGrowth

    check_min_support(min_support)
    items = baskets.select("items").where(F.col("items").isNotNull())
    n = items.count() if n_baskets is None else n_baskets
    if n == 0 or min_support > n:
        return baskets.sparkSession.createDataFrame([], ITEMSETS)
    params = {"itemsCol": "items", "minSupport": fpgrowth_fraction(min_support, n)}
    if num_partitions:
        params["numPartitions"] = num_partitions
    model = FPGrowth(**params).fit(items)
    mined = model.freqItemsets.select(
        F.array_sort("items").alias("itemset"), F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("support"))
    return workspace.save(mined, "fpgrowth")
