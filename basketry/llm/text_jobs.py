"""Jobs that tokenize the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.piece_codec import encode_pieces
from basketry.llm.tables import read_table
from basketry.llm.token_alignment import alignment_statistics
from basketry.llm.token_counts import count_tokens
from basketry.llm.token_files import read_token_files, write_token_files
from basketry.sources.storage import Workspace

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 4096
END_ID = 2


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text; digests of ids and decoded text show whether two runs or systems agree."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), read_vocabulary(PIECE_MODEL))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every text and whether it exceeds a context of 4,096 tokens."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(PIECE_MODEL))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts' ids as binary token files, read these back and list where each document lies in them."""
    files = write_token_files(read_table(spark, data_dir, "documents"), read_vocabulary(WORD_TOKENIZER), END_ID,
                              Workspace(spark, "token-files"))
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every text."""
    found = alignment_statistics(read_table(spark, data_dir, "documents"), read_vocabulary(BYTE_TOKENIZER),
                                 read_vocabulary(PIECE_MODEL), Workspace(spark, "token-alignment"))
    return found.withColumnsRenamed({"n_first": "n_a", "n_second": "n_b"})
