"""Alignment of two tokenizers: where their tokens end together and which tokens overlap.

Both tokenizers cut the same bytes, so each token has an end offset. The
shorter list of ends drives a galloping search into the longer one. Ends found
in both cut the tokens into groups, and the ranks of neighbouring ends give the
range of tokens that each token overlaps.

Texts are tokenized once, in blocks of bounded length. A block keeps its links
as positions in its own list of linked id pairs; only those lists are shuffled
to count pairs over all texts, and the counts return to the blocks.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.workers import ship_package, text_slices
from basketry.sources.storage import Workspace

BLOCK_CHARS = 1_000_000
_SECOND_BITS = 32
_SPACE = "▁"
# How byte-level vocabularies of this kind cut a text before they merge bytes.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space overflow the faster library's stack.
_LONG_GAP = re.compile(r"\s{50000}")
_TRIAL = "It's 12 o'clock,  isn't it?\n\n  ¿Qué?\t漢字 🙂 x=1;  "


def gallop(ends: np.ndarray, within: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """Position in ``within`` of the first value that isn't below each of ``ends``.

    Both are ascending, and no value of ``ends`` lies above all of ``within``.
    Steps from each guess double until they enclose the value, then halve.
    """
    low, high = guess.copy(), guess.copy()
    for bound, step_sign in ((low, -1), (high, 1)):
        step, active = 1, np.arange(len(ends))
        while len(active):
            here = within[bound[active]]
            beyond = here >= ends[active] if step_sign < 0 else here < ends[active]
            active = active[beyond & (bound[active] > 0 if step_sign < 0 else True)]
            bound[active] = np.clip(bound[active] + step_sign * step, 0, len(within) - 1)
            step *= 2
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return high
        middle = (low[open_] + high[open_]) // 2
        below = within[middle] < ends[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 as itself and other bytes as characters from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def _piece_bytes(library, piece: int) -> bytes:
    text = library.id_to_piece(piece)
    return bytes([int(text[3:-1], 16)]) if library.is_byte(piece) else text.replace(_SPACE, " ").encode()


class Vocabulary(NamedTuple):
    """Bytes and lengths of tokens by id, and their decimal ids followed by each separator."""

    tokens: list[bytes]
    lengths: np.ndarray
    labels: list[str]

    @classmethod
    def of(cls, tokens: list[bytes], closing: str) -> "Vocabulary":
        return cls(tokens, np.array([len(t) for t in tokens], dtype=np.int64),
                   [f"{n}," for n in range(len(tokens))] + [f"{n}{closing}" for n in range(len(tokens))])


class Aligned(NamedTuple):
    """Tokens and groups of several texts, one after the other.

    ``first`` and ``second`` are ids, ``n_first``, ``n_second`` and ``n_groups``
    counts by text; ``cut_first`` and ``cut_second`` the last token of each group.
    """

    first: np.ndarray
    second: np.ndarray
    n_first: np.ndarray
    n_second: np.ndarray
    n_groups: np.ndarray
    cut_first: np.ndarray
    cut_second: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    n_links: np.ndarray


class TokenAligner:
    """Aligns a byte-level vocabulary of the ``tokenizers`` library with a SentencePiece model."""

    def __init__(self, byte_definition: bytes, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.bytewise = Tokenizer.from_buffer(byte_definition)
        self.bytewise.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        characters = _byte_characters()
        entries = [self.bytewise.id_to_token(n) or "" for n in range(self.bytewise.get_vocab_size())]
        self.first = Vocabulary.of([bytes(characters.get(c, 63) for c in entry) for entry in entries], "|")
        special = self.bytewise.get_added_tokens_decoder()
        ranks = {token: n for n, token in enumerate(self.first.tokens) if n not in special}
        self.ranked = Encoding("alignment", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})
        if self.ranked.encode_ordinary(_TRIAL) != self._defined(_TRIAL):
            self.ranked = None
        self.second = Vocabulary.of([_piece_bytes(self.pieces, n) for n in range(self.pieces.get_piece_size())], ";")

    def _defined(self, text: str) -> list[int]:
        return self.bytewise.encode(text, add_special_tokens=False).ids

    def _first(self, text: str) -> list[int]:
        """Ids of the byte-level vocabulary, from the faster library where it follows the same rules."""
        return self._defined(text) if self.ranked is None or _LONG_GAP.search(text) else self.ranked.encode_ordinary(text)

    def _tokens(self, text: str, first: list[int], second: list[int]) -> tuple[list[int], list[int]]:
        """The ids, or none where either tokenizer doesn't give back the text after a space."""
        whole = f" {text}".encode()
        same = text and all(b"".join(map(vocabulary.tokens.__getitem__, ids)) == whole
                            for vocabulary, ids in ((self.first, first), (self.second, second)))
        return (first, second) if same else ([], [])

    def align(self, texts: list[str]) -> Aligned:
        first = [self._first(f" {text}") for text in texts]
        kept = [self._tokens(*row) for row in zip(texts, first, self.pieces.encode(texts, num_threads=1))]
        counts = [np.array([len(pair[side]) for pair in kept], dtype=np.int64) for side in (0, 1)]
        ids = [np.fromiter(chain.from_iterable(pair[side] for pair in kept), np.int64, counts[side].sum())
               for side in (0, 1)]
        ends = [np.cumsum(vocabulary.lengths[i]) for vocabulary, i in zip((self.first, self.second), ids)]
        fewer = int(len(ends[1]) < len(ends[0]))
        more = 1 - fewer
        start = [np.cumsum(n) - n for n in counts]
        text_of = np.repeat(np.arange(len(texts)), counts[fewer])
        inside = np.arange(len(ends[fewer])) - start[fewer][text_of]
        guess = start[more][text_of] + inside * counts[more][text_of] // np.maximum(counts[fewer][text_of], 1)
        found = gallop(ends[fewer], ends[more], guess)
        common = ends[more][found] == ends[fewer]
        cuts = {fewer: np.flatnonzero(common), more: found[common]}

        before = np.concatenate([[-1], found[:-1]])
        from_ = before + np.concatenate([[True], common[:-1]]) if len(found) else found
        width = found - from_ + 1
        driver = np.repeat(np.arange(len(found)), width)
        other = np.arange(len(driver)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(from_, width)
        linked = {fewer: ids[fewer][driver], more: ids[more][other]}
        by_text = lambda rows: np.bincount(text_of[rows], minlength=len(texts)).astype(np.int64)
        return Aligned(*ids, *counts, by_text(cuts[fewer]), cuts[0], cuts[1], (linked[0], linked[1]), by_text(driver))

    def written(self, aligned: Aligned) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, then of the second."""
        sides = []
        for ids, cut, vocabulary in ((aligned.first, aligned.cut_first, self.first),
                                     (aligned.second, aligned.cut_second, self.second)):
            closing = np.zeros(len(ids), dtype=np.int64)
            closing[cut] = 1
            sides.append((2 * (np.cumsum(closing) - closing), ids + closing * len(vocabulary.tokens)))
        order = np.argsort(np.concatenate([sides[0][0], sides[1][0] + 1]), kind="stable")
        labels = self.first.labels + self.second.labels
        codes = np.concatenate([sides[0][1], sides[1][1] + len(self.first.labels)])[order].tolist()
        stops = np.cumsum(aligned.n_first + aligned.n_second).tolist()
        return ["".join(map(labels.__getitem__, codes[a:b])).removesuffix(";") for a, b in zip([0, *stops], stops)]


@functools.lru_cache(maxsize=1)
def token_aligner(byte_definition: bytes, piece_model: bytes) -> TokenAligner:
    return TokenAligner(byte_definition, piece_model)


def token_groups(docs: DataFrame, byte_definition: bytes, piece_model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_groups``: the groups of ids that cover the same bytes, as text (see :meth:`TokenAligner.written`).

    Null and empty texts, and those that a tokenizer doesn't reproduce, have none.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def groups(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        aligner = token_aligner(byte_definition, piece_model)
        for texts in batches:
            slices = text_slices(iter([texts.to_frame("text")]), budget=BLOCK_CHARS)
            yield pd.Series([row for part in slices for row in aligner.written(aligner.align(part["text"].tolist()))],
                            dtype=object)

    return docs.withColumn("token_groups", groups(F.col(text_col)))


_DOCUMENT = "id: string, n_first: bigint, n_second: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string"
_BLOCKS = (f"block long, documents array<struct<{_DOCUMENT}>>, links binary, pairs array<long>, "
           "amounts array<long>")


def _aligned_blocks(frames: Iterator[pd.DataFrame], byte_definition: bytes, piece_model: bytes) -> Iterator[pd.DataFrame]:
    aligner = token_aligner(byte_definition, piece_model)
    block = TaskContext.get().partitionId() << _SECOND_BITS
    for part in text_slices(frames, budget=BLOCK_CHARS):
        aligned = aligner.align(part["text"].tolist())
        first, second = aligned.links
        pairs, places, amounts = np.unique((first << _SECOND_BITS) | second, return_inverse=True, return_counts=True)
        hashes = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in aligner.written(aligned)]
        numbers = (aligned.n_first, aligned.n_second, aligned.n_groups, aligned.n_links)
        documents = [dict(zip(("id", "n_first", "n_second", "n_groups", "n_links", "groups_sha256"), row))
                     for row in zip(part["id"].tolist(), *(n.tolist() for n in numbers), hashes)]
        yield pd.DataFrame({"block": [block], "documents": [documents],
                            "links": [places.astype(np.min_scalar_type(len(pairs))).tobytes()],
                            "pairs": [pairs], "amounts": [amounts]})
        block += 1


def _link_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the pair counts over each document's links; ``counts`` follow the order of the block's pairs."""
    for frame in frames:
        for documents, links, counts, best in zip(frame["documents"], frame["links"], frame["counts"], frame["best"]):
            rows = pd.DataFrame(list(documents))
            places = np.frombuffer(links, np.min_scalar_type(len(counts)))
            owner = np.repeat(np.arange(len(rows)), rows["n_links"])
            sums = np.zeros((2, len(rows)), dtype=np.int64)
            for total, values in zip(sums, (best, counts)):
                np.add.at(total, owner, np.asarray(values, dtype=np.int64)[places])
            yield rows.assign(n_best=sums[0], count_sum=sums[1])


def alignment_statistics(docs: DataFrame, byte_definition: bytes, piece_model: bytes, workspace: Workspace,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each text's tokens align, and how usual its links are among those of all texts.

    A link is a pair of tokens, one of each tokenizer, that share a byte; its
    count is how many links of all texts join the same two ids. Returns
    ``id_col``, ``n_first``, ``n_second``, ``n_groups``, ``n_links``, ``n_best``
    (links whose count is the highest of their second id), ``count_sum`` (over
    the links) and ``groups_sha256`` (of the groups as text; '' without any).

    One row per input row, repeated ones included. Null and empty texts, and
    those that a tokenizer doesn't reproduce, have zeros. A null id stays null.
    """
    ship_package(docs.sparkSession)
    numbered = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    blocks = workspace.save(numbered.mapInPandas(
        lambda frames: _aligned_blocks(frames, byte_definition, piece_model), _BLOCKS), "blocks")
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "amounts")).alias("place", "held")) \
        .select("block", "place", F.col("held.pairs").alias("pair"), F.col("held.amounts").alias("amount"))
    counted = workspace.save(held.groupBy("pair").agg(F.sum("amount").alias("count")), "pair-counts")
    second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << _SECOND_BITS) - 1)))
    ranked = counted.withColumn("best", F.col("count") == F.max("count").over(second))
    known = (held.join(ranked, "pair").groupBy("block")
             .agg(F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("known"))
             .select("block", F.col("known.count").alias("counts"), F.col("known.best").alias("best")))
    empty = F.array().cast("array<long>")
    joined = blocks.select("block", "documents", "links").join(known, "block", "left").select(
        "documents", "links", F.coalesce("counts", empty).alias("counts"),
        F.coalesce("best", F.array().cast("array<boolean>")).alias("best"))
    sums = joined.mapInPandas(_link_sums, _DOCUMENT.replace(":", "")
                              + ", n_best bigint, count_sum bigint")
    return sums.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_first", "n_second", "n_groups",
                       "n_links", "n_best", "count_sum", "groups_sha256")
