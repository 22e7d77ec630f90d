"""Token counts of a merge-type SentencePiece model, by a transducer that never builds the tokens.

The tokenizer is compiled, as texts need it, into a deterministic transducer
over characters. Each transition carries the change in the number of tokens
that its character causes; the sum over a text is its token count. A state
holds what later merges can depend on: the longest end of the text that may
still grow into a piece, with the last token and the relative count at every
position in it.

Texts are cut into chunks. A chunk's map takes the state before it to a count
and the state after it. Where a new word starts, all states meet, so a map is
a short head that still depends on the state before it, then a fixed count
and end state. The maps are composed by a parallel prefix scan.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.merges import MARK, WORD, MergeVocabulary, merge_vocabulary
from basketry.llm.workers import ship_package, text_slices

CHUNK_CHARS = 16_384
MAX_STATES = 250_000
MAX_WORDS = 500_000
_WORD_START = re.compile(f"[^{MARK}]{MARK}")


class State(dict):
    """Transitions by character to (next state, change in the count)."""

    __slots__ = ("tail", "lasts", "counts")


class ChunkMap(NamedTuple):
    """``head`` is read from the state before the chunk; ``end`` is None if no word starts in it."""

    head: str
    count: int
    end: State | None


class WordCounts(dict):
    """The fixed part of the maps, word by word: a word's count from the state in which words start."""

    def __init__(self, transducer: CountingTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        self[word] = count = self.transducer.run(self.transducer.root, word)[0]
        return count


class CountingTransducer:
    def __init__(self, vocabulary: MergeVocabulary):
        self.vocabulary = vocabulary
        self.prefixes = {piece[:n] for piece in vocabulary.ids for n in range(1, len(piece) + 1)}
        self.words = WordCounts(self)
        self.reset()

    def reset(self) -> None:
        """Drop all compiled states; texts compile them anew."""
        self.states: dict[tuple, State] = {}
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.root = self._state("", ("",), (0,))

    def _state(self, tail: str, lasts: tuple[str | None, ...], counts: tuple[int | None, ...]) -> State:
        key = (tail, lasts, counts)
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = State()
            state.tail, state.lasts, state.counts = key
        return state

    def _may_follow(self, last: str, piece: str) -> bool:
        """Whether the agenda leaves exactly these two pieces of their joined text."""
        known = self.adjacent.get((last, piece))
        if known is None:
            known = self.vocabulary.pieces(last + piece) == ([last, piece] if last else [piece])
            self.adjacent[last, piece] = known
        return known

    def _compile(self, state: State, char: str) -> tuple[State, int]:
        if char == MARK and not state.tail.endswith(MARK) and state is not self.root:
            state[char] = step = self.root.get(char) or self._compile(self.root, char)
            return step
        text, ids = state.tail + char, self.vocabulary.ids
        for start in range(len(text)):
            piece = text[start:]
            if (piece in ids or len(piece) == 1) and self._may_follow(state.lasts[start], piece):
                break
        count = state.counts[start] + (1 if piece in ids else len(piece.encode("utf-8", "replace")))
        keep = next((n for n in range(len(text)) if text[n:] in self.prefixes), len(text))
        lasts, counts = [], []
        for n in range(keep, len(text) + 1):
            open_here = n == len(text) or text[n:] in self.prefixes
            lasts.append((*state.lasts, piece)[n] if open_here else None)
            counts.append((*state.counts, count)[n] - count if open_here else None)
        state[char] = step = (self._state(text[keep:], tuple(lasts), tuple(counts)), count)
        return step

    def run(self, state: State, text: str) -> tuple[int, State]:
        """Tokens that ``text`` adds after ``state``, and the state behind it."""
        total = 0
        for char in text:
            step = state.get(char)
            if step is None:
                step = self._compile(state, char)
            state, count = step
            total += count
        return total, state

    def chunk_map(self, chunk: str) -> ChunkMap:
        found = _WORD_START.search(chunk)
        if not found:
            return ChunkMap(chunk, 0, None)
        *words, last = WORD.findall(chunk, found.end() - 1)
        count, end = self.run(self.root, last)
        return ChunkMap(chunk[:found.end() - 1], sum(map(self.words.__getitem__, words)) + count, end)

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        if first.end is None:
            return ChunkMap(first.head + second.head, second.count, second.end)
        count, end = self.run(first.end, second.head)
        return ChunkMap(first.head, first.count + count + second.count, end if second.end is None else second.end)

    def running_counts(self, text: str, chunk_chars: int = CHUNK_CHARS) -> list[int]:
        """Tokens of ``text`` up to the end of each chunk, as if the text ended there; the last is its total."""
        if not text:
            return [0]
        if len(self.states) > MAX_STATES:
            self.reset()
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        marked = MARK + text.replace(" ", MARK)
        maps = [ChunkMap("", 0, self.root)]
        maps += (self.chunk_map(marked[i:i + chunk_chars]) for i in range(0, len(marked), chunk_chars))
        reach = 1
        while reach < len(maps):
            maps = maps[:reach] + [self.compose(a, b) for a, b in zip(maps, maps[reach:])]
            reach *= 2
        return [chunk.count for chunk in maps[1:]]


@functools.lru_cache(maxsize=2)
def counting_transducer(model: bytes) -> CountingTransducer:
    """The transducer of a model, with the states compiled by earlier tasks of the same worker."""
    return CountingTransducer(merge_vocabulary(model))


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``chunk_tokens``.

    ``chunk_tokens`` holds the running token count at the end of every 16,384
    characters. Counts are those of the model's own library without begin and
    end tokens. Null and empty texts have no tokens; repeated and null ids keep
    their rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = counting_transducer(model)
        for part in text_slices(frames):
            counts = [transducer.running_counts(text) for text in part["text"]]
            yield pd.DataFrame({"id": part["id"], "n_bytes": part["n_bytes"],
                                "n_tokens": [c[-1] for c in counts], "chunk_tokens": counts})

    # As text, ids stay exact beside a null one.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInPandas(count, "id string, n_bytes long, n_tokens long, chunk_tokens array<long>")
            .select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_bytes", "n_tokens", "chunk_tokens"))
