"""Personal data in texts: exact formats, and what a boosted-tree model finds to look like them.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers;
what passes their checks always counts. Loose patterns propose further,
overlapping spans: other spellings, and numbers that a strict match missed
because it ran on into a neighbouring one. Trees learn from the proposals that
lie on a checked span how such data looks and what stands around it. Their
inputs leave out the marks that make a span match strictly, such as a phone
number's plus sign. Of the other proposals, those are added that score where
nearly all of their kind are checked spans.

Everything runs on built-in functions and Spark ML. Texts are read once; only
matches and a few characters around them are shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.storage import Workspace

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# Checked formats. Possessive repeats and starts at the edge of a run keep long texts linear.
STRICT = {
    EMAIL: r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[ -]?[0-9])++",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT = r"(?:\s?[\[({]\s?(?:at|@)\s?[\])}]\s?|\s?@\s?|\sat\s)"
_DOT = r"(?:\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\.|\sdot\s)"
LOOSE = [
    (EMAIL, rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,6}}"),
    (IP, r"(?<![0-9])[0-9]{1,3}(?:\s?(?:[\[(]\.[\])]|[.,])\s?[0-9]{1,3}){3}(?![0-9])"),
    (CARD, r"(?<![0-9])[0-9]{4}[ .\-/]{0,2}(?:[0-9]{4}[ .\-/]{0,2}[0-9]{4}[ .\-/]{0,2}[0-9]{1,7}"
           r"|[0-9]{6}[ .\-/]{0,2}[0-9]{4,5})(?![0-9])"),
    (PHONE, r"(?<![0-9])\(?[0-9][0-9 ().\-/]{5,20}[0-9](?![0-9])"),
    (PHONE, r"(?<![0-9])(?:\+[0-9]{1,3}[ .\-]{0,2})?\(?[0-9]{3}\)?[ .\-/]{0,2}[0-9]{3}[ .\-/]{0,2}[0-9]{4}(?![0-9])"),
]
# Words that tend to stand before each kind of data.
CUES = {
    EMAIL: "mail|contact|write|correo|courriel|schreib",
    IP: r"\bip\b|host|server|address|login|client",
    CARD: "card|visa|master|amex|credit|debit|karte|carte|tarjeta",
    PHONE: r"phone|\btel|call|fax|mobile|cell|whatsapp|telefon|ruf",
}
_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

# Context kept on either side of a match.
BEFORE_CHARS, AFTER_CHARS = 40, 10
# At most this many proposals of each class are learned from.
MAX_EXAMPLES = 10_000
# From a kind's threshold on, at least this share of its proposals lies on checked spans.
MIN_PRECISION = 0.9
N_TREES, TREE_DEPTH = 15, 3
_STEPS = 50


def _matches(text: Column, number: int, pattern: str) -> Column:
    """The text between matches and the match after each, as lengths, edges and ``value``.

    The last element, which only holds what follows the last match, has no
    ``value``. No match gives an empty array.
    """
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    found = F.filter(both, lambda part, place: part["value"].isNotNull() | (place > 0))
    return F.transform(found, lambda part, place: F.struct(
        F.lit(number).alias("pattern"), place.alias("place"), F.length(part["gap"]).alias("gap"),
        part["value"].alias("value"), F.right(part["gap"], F.lit(BEFORE_CHARS)).alias("before"),
        F.left(part["gap"], F.lit(AFTER_CHARS)).alias("edge")))


def _checked(kind: Column, value: Column) -> Column:
    """Whether a strict match of ``kind`` passes its check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == EMAIL, True).when(kind == IP, value.rlike(_PARTS))
            .when(kind == CARD, F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .otherwise(F.length(digits).between(10, 15)))


def _placed(scanned: DataFrame) -> DataFrame:
    """One row per match with its offsets in code points, dealt by text."""
    patterns = [*STRICT.items(), *LOOSE]
    rows = scanned.select("row", F.explode("matches").alias("m")).select("row", "m.*").repartition("row")
    order = Window.partitionBy("row", "pattern").orderBy("place")
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(order)
    kind = F.element_at(F.array(*[F.lit(kind) for kind, _ in patterns]), F.col("pattern") + 1)
    return (rows.withColumn("end", end).withColumn("after", F.lead("edge").over(order))
            .where(F.col("value").isNotNull())
            .select("row", kind.alias("kind"), (F.col("pattern") < len(STRICT)).alias("strict"),
                    (F.col("end") - F.length("value")).alias("start"), "end", "value", "before", "after"))


def _on_checked_span(spans: DataFrame) -> DataFrame:
    """The proposals, with ``known``: whether one shares a character with a checked span of its kind."""
    so_far = lambda start: (Window.partitionBy("row", "kind").orderBy(start)
                            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    checked = lambda column: F.when(F.col("strict"), F.col(column))
    earlier = F.max(checked("end")).over(so_far(F.asc("start")))
    later = F.min(checked("start")).over(so_far(F.desc("start")))
    known = F.coalesce(earlier > F.col("start"), F.lit(False)) | F.coalesce(later < F.col("end"), F.lit(False))
    return spans.withColumn("known", known).where(~F.col("strict"))


def _inputs() -> dict[str, Column]:
    """What the trees see of a proposal: its kind, format and surroundings."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    digits = F.regexp_replace(value, "[^0-9]", "")
    groups = F.filter(F.split(value, "[^0-9]+"), lambda group: group != "")
    tail = F.regexp_extract(value, "([A-Za-z0-9-]+)$", 1)
    cue = F.coalesce(*[F.when((F.col("kind") == kind) & F.lower(before).rlike(words), 1) for kind, words in CUES.items()],
                     F.lit(0))
    flags = {
        "valid_digits": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "valid_parts": F.regexp_replace(value, "[^0-9]+", ".").rlike(_PARTS),
        "letters_end": tail.rlike("^[A-Za-z]{2,}$"),
        "in_word": before.rlike(r"[\p{L}0-9_]$") | after.rlike(r"^[\p{L}0-9_]"),
        "in_code": before.rlike(r"[=\"'#/:$€£.,-]$"),
        "in_brackets": value.contains("("),
    }
    return {
        "of_kind": F.col("kind"), "n_digits": F.length(digits), "n_groups": F.size(groups),
        "first_group": F.length(F.get(groups, F.lit(0))), "last_group": F.length(F.get(groups, F.size(groups) - 1)),
        "n_marks": F.length(F.regexp_replace(value, "[A-Za-z0-9+]", "")), "tail_length": F.length(tail), "cue": cue,
        **{name: flag.cast("int") for name, flag in flags.items()},
    }


def _likely(proposals: DataFrame, workspace: Workspace) -> DataFrame | None:
    """Proposals off the checked spans that look like them, with ``score``; None without examples of both sorts."""
    inputs = _inputs()
    seen = workspace.save(proposals.select(
        "row", "kind", "start", "end", "known", F.xxhash64("value", "before", "start").alias("draw"),
        *[F.coalesce(column, F.lit(0)).cast("double").alias(name) for name, column in inputs.items()]), "proposals")
    sample = [seen.where(F.col("known") == known).orderBy("draw", *inputs).limit(MAX_EXAMPLES) for known in (True, False)]
    examples, counts = workspace.save_observed(
        sample[0].unionByName(sample[1]).withColumn("label", F.col("known").cast("double")), "examples",
        F.count(F.when(F.col("known"), 1)).alias("known"), F.count(F.when(~F.col("known"), 1)).alias("other"))
    if not counts["known"] or not counts["other"]:
        return None
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    model = GBTClassifier(maxIter=N_TREES, maxDepth=TREE_DEPTH, seed=1).fit(assembler.transform(examples))
    scored = workspace.save(
        model.transform(assembler.transform(seen))
        .select("row", "kind", "start", "end", "known",
                F.floor(vector_to_array("probability")[1] * _STEPS).cast("int").alias("score")), "scored")
    from_score = Window.partitionBy("kind").orderBy(F.desc("score"))
    steps = scored.groupBy("kind", "score").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("known"), 1)).alias("k"))
    limits = (steps.withColumn("precision", F.sum("k").over(from_score) / F.sum("n").over(from_score))
              .where(F.col("precision") >= MIN_PRECISION).groupBy("kind").agg(F.min("score").alias("least")))
    return scored.where(~F.col("known")).join(limits, "kind").where(F.col("score") >= F.col("least"))


def _best_of_overlapping(spans: DataFrame) -> DataFrame:
    """One span of each run of overlapping ones of a kind: the best score, then the longest, then the first."""
    order = Window.partitionBy("row", "kind").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("new_run", F.coalesce(reached <= F.col("start"), F.lit(True)).cast("int")) \
        .withColumn("run", F.sum("new_run").over(order))
    best = Window.partitionBy("row", "kind", "run").orderBy(F.desc("score"), F.desc(F.col("end") - F.col("start")), "start")
    return runs.withColumn("place", F.row_number().over(best)).where("place = 1")


def personal_data(docs: DataFrame, workspace: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``checked`` and ``spans`` of every row: arrays of (start, kind, end) in ascending order.

    ``kind`` is a position in :data:`KINDS`; offsets count code points from 0,
    the end excluded. ``checked`` holds the strict matches that pass their
    check, ``spans`` also those added. Null and empty texts have none. Repeated
    rows and null ids keep rows of their own; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = [*STRICT.items(), *LOOSE]
    scanned = workspace.save(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.concat(*[_matches(text, n, pattern) for n, (_, pattern) in enumerate(patterns)]).alias("matches")), "matches")
    placed = workspace.save(
        _placed(scanned).where(~F.col("strict") | _checked(F.col("kind"), F.col("value"))), "placed")
    strict = placed.where("strict").select("row", "kind", "start", "end", F.lit(True).alias("strict"))
    likely = _likely(_on_checked_span(placed), workspace)
    spans = strict
    if likely is not None:
        spans = strict.unionByName(_best_of_overlapping(likely).select("row", "kind", "start", "end",
                                                                       F.lit(False).alias("strict")))
    span = F.struct("start", "kind", "end")
    listed = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.when(F.col("strict"), span))).alias("checked"),
                                      F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return (scanned.select("row", "id").join(listed, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce("checked", none).alias("checked"),
                    F.coalesce("spans", none).alias("spans")))


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
