"""SentencePiece encoding and decoding of whole texts with merge-type vocabularies.

Each text is cut into words, and every word not seen before runs through the
pair agenda of :mod:`basketry.llm.merges`. The ids of these words are checked
against the sentencepiece library in the same Arrow batch; the library also
turns the ids of each whole text back into text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.merges import MARK, WORD, merge_vocabulary
from basketry.llm.workers import kept_tool, releasing, ship_package, text_slices

MAX_WORDS = 900_000


class PieceCodec:
    def __init__(self, model: bytes, begin: bool, end: bool):
        self.vocabulary = merge_vocabulary(model)
        library = self.vocabulary.library
        self.begin = np.array([library.bos_id()] if begin else [], dtype="<u4").tobytes()
        self.end = np.array([library.eos_id()] if end else [], dtype="<u4").tobytes()
        self.words: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode new words and compare them with the library, which sets a word mark before each text itself."""
        found = self.vocabulary.encode_words(words)
        expected = self.vocabulary.library.encode([word[1:].replace(MARK, " ") for word in words], num_threads=1)
        ids = np.fromiter((i for row in expected for i in row), dtype="<u4").tobytes()
        if b"".join(row for word, row in zip(words, found, strict=True) if word != MARK) != ids:
            raise ValueError("the agenda and the sentencepiece library disagree on a word of this batch")
        self.words.update(zip(words, found, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, begin and end ids included."""
        cut = [WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        new = list({word for words in cut for word in words} - self.words.keys())
        if new:
            self._learn(new)
        known = self.words
        return [b"".join([self.begin, *map(known.__getitem__, words), self.end]) for words in cut]

    def decode(self, ids: list[bytes]) -> list[str]:
        return [self.vocabulary.library.decode(np.frombuffer(row, dtype="<u4").tolist()) for row in ids]


def piece_codec(model: bytes, begin: bool, end: bool) -> PieceCodec:
    """The codec of a model, with the words learned earlier in the same task."""
    return kept_tool(("piece codec", model, begin, end), lambda: PieceCodec(model, begin, end))


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                  begin: bool = True, end: bool = True) -> DataFrame:
    """One row per document: id, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` text.

    Null and empty texts hold only the begin and end ids and decode to an empty
    text. Repeated and null ids keep their rows; other columns are ignored. A text is
    handled whole, whatever its length.
    """
    ship_package(docs.sparkSession)

    @releasing
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model, begin, end)
        for part in text_slices(frames):
            ids = codec.encode(part["text"].tolist())
            yield pd.DataFrame({"id": part["id"], "ids": ids, "decoded": codec.decode(ids)})

    # As text, ids stay exact beside a null one.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInPandas(encode, "id string, ids binary, decoded string")
            .select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "ids", "decoded"))
