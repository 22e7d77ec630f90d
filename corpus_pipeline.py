"""From raw documents to training tokens, in five stages.

Each stage takes all documents that the one before kept and returns a table
of the same columns (the last one: token ids). :func:`run` writes every stage's
table to the session's shared storage and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.languages import UNDETERMINED, fit_languages, language_of
from basketry.llm.piece_codec import encode_pieces
from basketry.llm.shingle_join import one_of_each_group
from basketry.llm.site_lines import drop_boilerplate
from basketry.llm.source_mix import mixture
from basketry.llm.tables import read_table
from basketry.llm.text_jobs import PIECE_MODEL, read_vocabulary
from basketry.llm.workers import ship_package
from basketry.sources.storage import Workspace

MIN_LANGUAGE_SHARE = 0.5
# A text of which less than this share and fewer than so many words would be left keeps its boilerplate.
MIN_LEFT_SHARE, MIN_LEFT_WORDS = 0.2, 10


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with at least half of their letters in one of the labelled languages."""
    ship_package(spark)
    found = language_of(fit_languages(docs))("text")
    return (docs.withColumn("_found", found)
            .where((F.col("_found.lang_pred") != UNDETERMINED) & (F.col("_found.score") >= MIN_LANGUAGE_SHARE))
            .drop("_found"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that more than a twentieth of a source's documents hold out of all its texts but one.

    Near copies of one article would shrink to the few words in which they
    differ, and no longer be told as copies. A text with next to nothing of its
    own therefore stays whole for the next stage.
    """
    cleaned = drop_boilerplate(docs.withColumn("_whole", F.col("text")), Workspace(spark, "pipeline-lines"))
    stub = ((F.col("n_dropped") > 0) & (F.length("text") < F.length("_whole") * MIN_LEFT_SHARE)
            & (F.regexp_count("text", F.lit(r"\S+")) < MIN_LEFT_WORDS))
    cleaned = cleaned.withColumn("text", F.when(stub, F.col("_whole")).otherwise(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% of their five-word sequences."""
    return one_of_each_group(docs, Workspace(spark, "pipeline-duplicates")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their target weights."""
    return mixture(docs, Workspace(spark, "pipeline-mix"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    encoded = encode_pieces(docs, read_vocabulary(PIECE_MODEL))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language identification", known_language),
    ("boilerplate lines", without_boilerplate),
    ("near-duplicate texts", without_near_duplicates),
    ("source mixture", mixed_sources),
    ("token ids", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    workspace, docs = Workspace(spark, "pipeline"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = workspace.save(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
