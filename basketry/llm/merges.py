"""Merge-type SentencePiece vocabularies: the pair agenda that turns words into piece ids.

A merge-type model starts from single characters and joins, again and again,
the adjacent pair whose joined piece scores highest, leftmost first among
equals. No piece holds a word mark after another character, so a text may be
cut before each run of word marks and its words encoded one by one.
"""

from __future__ import annotations

import functools
import heapq
import re

import numpy as np
import sentencepiece

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*")
_NONE = np.iinfo(np.int32).max
_WIDE = 40


class MergeVocabulary:
    """Pieces and pair scores of one merge-type model, compiled for lookups by symbol number.

    Symbols are the model's ordinary pieces plus every single character in
    them. A character outside the vocabulary becomes its UTF-8 bytes' pieces.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        ids = range(lib.vocab_size())
        special = {i for i in ids if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        if any(lib.is_unused(i) for i in ids):
            raise ValueError("models with unused pieces need resegmentation, which this encoder lacks")
        self.ids = {lib.id_to_piece(i): i for i in ids if i not in special}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("a piece runs across words, so words can't be encoded one by one")
        if lib.normalize(" aΩ ﬁ\t") != f"{MARK}{MARK}aΩ{MARK}ﬁ\t":
            raise ValueError("the model normalizes characters, which this encoder doesn't")
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(lib.is_byte(i) for i in self.bytes):
            raise ValueError("the model has no byte pieces")
        order = sorted(self.ids, key=lambda piece: (-lib.get_score(self.ids[piece]), self.ids[piece]))
        self.rank = {piece: n for n, piece in enumerate(order)}
        chars = sorted({c for piece in order for c in piece} - self.rank.keys())
        self.symbols = order + chars
        self._compile()

    def _compile(self) -> None:
        number = {piece: n for n, piece in enumerate(self.symbols)}
        pairs = {}
        for piece, n in self.rank.items():
            for cut in range(1, len(piece)):
                left, right = number.get(piece[:cut]), number.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * len(self.symbols) + right] = n
        self._keys = np.array(sorted(pairs), dtype=np.int64)
        self._ranks = np.array([pairs[k] for k in self._keys.tolist()], dtype=np.int32)
        singles = sorted(piece for piece in number if len(piece) == 1)
        self._chars = np.array([ord(c) for c in singles], dtype=np.uint32)
        self._char_symbols = np.array([number[c] for c in singles], dtype=np.int32)
        self._symbol_ids = np.array([self.ids.get(piece, -1) for piece in self.symbols], dtype=np.int64)

    def pieces(self, word: str) -> list[str]:
        """``word`` as pieces, by a heap of its adjacent pairs in order of score and position."""
        parts: list[str] = list(word)
        after, before = [*range(1, len(parts)), -1], list(range(-1, len(parts) - 1))
        agenda: list[tuple[int, int, str, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (n := self.rank.get(joined := parts[left] + parts[right])) is not None:
                heapq.heappush(agenda, (n, left, joined, right))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while agenda:
            _, left, joined, right = heapq.heappop(agenda)
            if not parts[left] or not parts[right] or after[left] != right or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [part for part in parts if part]

    def piece_ids(self, pieces: list[str]) -> list[int]:
        out: list[int] = []
        for piece in pieces:
            if (n := self.ids.get(piece)) is not None:
                out.append(n)
            else:
                out.extend(self.bytes[b] for b in piece.encode("utf-8", "replace"))
        return out

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * len(self.symbols) + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._ranks[at], _NONE)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit integers.

        All words of similar length step through their agendas together: in
        each round every word joins its best pair and so loses one symbol.
        """
        out = [b""] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for low, high in ((0, 8), (8, 16), (16, _WIDE)):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            if len(rows):
                self._encode_rows(words, rows, lengths[rows], high, out)
        for i in np.flatnonzero(lengths > _WIDE).tolist():
            out[i] = np.array(self.piece_ids(self.pieces(words[i])), dtype="<u4").tobytes()
        return out

    def _encode_rows(self, words: list[str], rows: np.ndarray, lengths: np.ndarray, width: int,
                     out: list[bytes]) -> None:
        codes = np.frombuffer("".join(words[i] for i in rows.tolist()).encode("utf-32-le", "surrogatepass"),
                              dtype="<u4")
        at = np.minimum(np.searchsorted(self._chars, codes), len(self._chars) - 1)
        known = self._chars[at] == codes
        found = np.where(known, self._char_symbols[at], -2)
        table = np.full((len(rows), width), -1, dtype=np.int32)
        table[np.arange(width) < lengths[:, None]] = found
        odd = np.zeros(len(rows), dtype=bool)
        odd[np.repeat(np.arange(len(rows)), lengths)[~known | (self._symbol_ids[found] < 0)]] = True
        for i in rows[odd].tolist():
            out[i] = np.array(self.piece_ids(self.pieces(words[i])), dtype="<u4").tobytes()
        rows, table = rows[~odd], table[~odd]
        ranks = self._pair_ranks(table[:, :-1], table[:, 1:])
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            line = np.arange(len(rows))
            joined = ranks[line, best] if ranks.shape[1] else np.full(len(rows), _NONE)
            done = joined == _NONE
            if done.any():
                ended = table[done]
                filled = ended >= 0
                ids = self._symbol_ids[ended[filled]].astype("<u4").tobytes()
                stops = (np.cumsum(filled.sum(axis=1)) * 4).tolist()
                start = 0
                for i, stop in zip(rows[done].tolist(), stops, strict=True):
                    out[i] = ids[start:stop]
                    start = stop
                rows, table, ranks, best, joined = rows[~done], table[~done], ranks[~done], best[~done], joined[~done]
                line = np.arange(len(rows))
            if not len(rows):
                break
            table[line, best] = joined
            keep = np.ones(table.shape, dtype=bool)
            keep[line, best + 1] = False
            table = table[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[line, best] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            for shift in (-1, 0):
                pair = best + shift
                some = (pair >= 0) & (pair < ranks.shape[1])
                ranks[line[some], pair[some]] = self._pair_ranks(table[line[some], pair[some]],
                                                                 table[line[some], pair[some] + 1])


@functools.lru_cache(maxsize=2)
def merge_vocabulary(model: bytes) -> MergeVocabulary:
    """The compiled vocabulary of a model file's content, kept for later tasks of the same worker."""
    return MergeVocabulary(model)
