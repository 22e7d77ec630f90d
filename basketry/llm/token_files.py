"""Binary token-id files: write whole texts' ids in document order and read them back.

A file holds groups of blocks, each block coded on its own by
:mod:`basketry.llm.range_coder` with a checksum of its ids. Layout, all
little-endian:

``BKTOKID1``, then per group: number of blocks and of documents ending in it
(2 x uint32); per block its ids, coded bytes and CRC-32 of the ids (3 x
uint32); per ended document its id and number of ids (2 x int64); the coded
blocks, the first with the group's id frequencies. A document may span groups
but not files.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.files import reading, whole_file
from basketry.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from basketry.llm.workers import ship_package, text_slices
from basketry.sources.storage import Workspace

MAGIC = b"BKTOKID1"
GROUP_IDS = 4096 * BLOCK_IDS
MAX_PIECES = 900_000
SLICE_CHARS = 4_000_000
_MARK = "|"
_RUN = 1000
# A common way to cut text; under it, words of these characters fall into runs that can be encoded alone.
_CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
# What a byte of UTF-8 text belongs to: white space, a letter, a digit, a sign, or a word for the whole tokenizer.
_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[33:127] = _SIGN
_KINDS[[*b"'<"]] = _OTHER
_KINDS[[*b" \n\t\r"]] = _SPACE
_KINDS[[*b"0123456789"]] = _DIGIT
_KINDS[65:91] = _KINDS[97:123] = _LETTER
# Letters from U+00C0 to U+00FF have this first byte; with other first bytes, the word is of the other kind anyway.
_LATIN = 0xC3
_KINDS[128:192] = _KINDS[_LATIN] = _LETTER
_NOT_PLAIN = re.compile(rb"[\x00-\x20'<\x7f\xc0-\xc2\xc4-\xff]|\xc3[\x97\xb7]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def cut_pieces(text: bytes, plain: bool = True) -> tuple[np.ndarray, pa.BinaryArray]:
    """Where the pieces of a UTF-8 text start, and the pieces without the white space between them.

    A piece is a lower-case run of letters or of signs or a single digit. A word
    with any other character is a piece as it stands, as all words are unless
    ``plain``.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    kinds, lower = _KINDS.take(data), _LOWER.take(data)
    second = np.flatnonzero(data[:-1] == _LATIN) + 1
    value = data[second]
    lower[second] += np.where(value < 0x9F, 32, 0).astype(np.uint8)
    kinds[second[(value == 0x97) | (value == 0xB7)]] = _OTHER
    other = np.flatnonzero(kinds == _OTHER if plain else kinds != _SPACE)
    if len(other):
        border = np.flatnonzero(np.diff(kinds == _SPACE, prepend=True, append=True))
        words = np.unique(np.searchsorted(border, other, side="right") - 1)
        whole = np.zeros(len(data) + 1, dtype=np.int8)
        whole[border[words]] = 1
        whole[border[words + 1]] -= 1
        whole = whole.cumsum(dtype=np.int8)[:-1].view(bool)
        kinds[whole] = _OTHER
        lower[whole] = data[whole]
    new = kinds == _DIGIT
    new[:1] = True
    new[1:] |= kinds[1:] != kinds[:-1]
    starts = np.flatnonzero(new)
    sizes, of = np.diff(starts, append=len(data)), kinds[starts]
    some = of != _SPACE
    offsets = np.concatenate(([0], sizes[some].cumsum())).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                   [None, pa.py_buffer(offsets), pa.py_buffer(lower[kinds != _SPACE])])
    return starts[some], pieces


class PieceIds:
    """Encodes lower-case runs of letters or of signs, and single digits, without cutting or normalizing them again."""

    def __init__(self, definition: dict):
        from tokenizers import Tokenizer

        bytes_only = definition["pre_tokenizer"]["pretokenizers"][1]
        cut = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, bytes_only]}
        self.tokenizer = Tokenizer.from_str(json.dumps(
            {**definition, "normalizer": None, "added_tokens": [], "pre_tokenizer": cut}))
        suffix, vocabulary = definition["model"]["end_of_word_suffix"], self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[n for token, n in vocabulary.items() if token.endswith(suffix)]] = True

    @staticmethod
    def suits(definition: dict) -> bool:
        """Whether the tokenizer cuts text in the common way and marks the last token of each run."""
        cut, normalizer = definition["pre_tokenizer"] or {}, definition["normalizer"] or {}
        steps = cut.get("pretokenizers", [])
        return (normalizer.get("normalizers") == _NORMALIZERS and len(steps) == 2
                and steps[0].get("pattern") == {"Regex": _CUT} and steps[0].get("invert") is True
                and steps[0].get("behavior") == "Removed"
                and steps[1]["type"] == "ByteLevel" and not steps[1]["use_regex"] and not steps[1]["add_prefix_space"]
                and bool(definition["model"].get("end_of_word_suffix"))
                and all(token["content"].startswith("<") for token in definition["added_tokens"]))

    def encode(self, pieces: list[str]) -> list[bytes]:
        out = []
        runs = [" ".join(pieces[i:i + _RUN]) for i in range(0, len(pieces), _RUN)]
        for found in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False):
            ids = np.array(found.ids, dtype="<u4")
            ends, packed = (np.flatnonzero(self.last[ids]) + 1) * 4, ids.tobytes()
            out += [packed[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        return out


class WordIds:
    """Encodes texts with a ``tokenizers`` vocabulary piece by piece, remembering pieces.

    It suits tokenizers that split at white space and drop it, so that no
    token depends on text beyond the nearest space, tab or line break.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        if [self.ids(text) for text in ("a b", "a \n\t b")] != 2 * [self.ids("a") + self.ids("b")]:
            raise ValueError("the tokenizer keeps white space, so words can't be encoded one by one")
        self.known: dict[bytes, bytes] = {}
        rules = json.loads(definition)
        self.pieces = PieceIds(rules) if PieceIds.suits(rules) else None
        mark = self.ids(_MARK)
        if len(mark) != 1 or self.ids(f"a {_MARK} b") != self.ids("a") + mark + self.ids("b"):
            raise ValueError(f"the tokenizer has no id of its own for {_MARK!r}")
        self.mark = mark[0]

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of new pieces.

        Words of other characters are encoded in long runs, with a mark after
        each word, or one by one if they hold the mark themselves.
        """
        words = pieces
        if self.pieces:
            simple = [piece for piece in pieces if not _NOT_PLAIN.search(piece)]
            self.known.update(zip(simple, self.pieces.encode([piece.decode() for piece in simple]), strict=True))
            words = [piece for piece in pieces if _NOT_PLAIN.search(piece)] if len(simple) < len(pieces) else []
        if not words:
            return
        plain = [word for word in words if _MARK not in word.decode()]
        runs = [plain[i:i + _RUN] for i in range(0, len(plain), _RUN)]
        joined = [f" {_MARK} ".join([*map(bytes.decode, run), ""]) for run in runs]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, dtype="<u4")
            ends = np.flatnonzero(ids == self.mark)
            starts, packed = np.concatenate(([0], ends[:-1] + 1)) * 4, ids.tobytes()
            for word, start, end in zip(run, starts.tolist(), (ends * 4).tolist(), strict=True):
                self.known[word] = packed[start:end]
        for word in set(words).difference(plain):
            self.known[word] = np.array(self.ids(word.decode()), dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        coded = [text.encode() for text in texts]
        places, pieces = cut_pieces(b"\n".join(coded), plain=self.pieces is not None)
        found = pieces.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        if new := [piece for piece in distinct if piece not in self.known]:
            self.learn(new)
        rows = list(map(self.known.__getitem__, distinct))
        sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows)) // 4
        numbers = found.indices.to_numpy()
        counts = sizes.take(numbers)
        ends = np.concatenate(([0], counts.cumsum()))
        from_ = np.repeat((sizes.cumsum() - sizes).take(numbers) - ends[:-1], counts)
        from_ += np.arange(len(from_))
        ids = np.frombuffer(b"".join(rows), dtype="<u4").take(from_).tobytes()
        text_ends = np.cumsum([len(text) + 1 for text in coded])
        cuts = (ends[np.searchsorted(places, text_ends)] * 4).tolist()
        return [ids[start:end] for start, end in zip([0, *cuts[:-1]], cuts, strict=True)]


@functools.lru_cache(maxsize=2)
def word_ids(definition: bytes) -> WordIds:
    """The encoder of a tokenizer file's content, kept for later tasks of the same worker."""
    return WordIds(definition)


class TokenFileWriter:
    def __init__(self, stream):
        self.stream = stream
        self.pending: list[bytes] = []
        self.docs: list[tuple[int, int]] = []
        self.size = 0
        stream.write(MAGIC)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4))
        self.pending.append(ids)
        self.size += len(ids) // 4
        if self.size >= GROUP_IDS:
            self.flush()

    def flush(self) -> None:
        ids = np.frombuffer(b"".join(self.pending), dtype="<u4")
        docs, self.docs, self.pending, self.size = self.docs, [], [], 0
        for start in range(0, max(len(ids), 1), GROUP_IDS):
            part = ids[start:start + GROUP_IDS]
            ended = docs if start + GROUP_IDS >= len(ids) else []
            blocks = [part[i:i + BLOCK_IDS] for i in range(0, len(part), BLOCK_IDS)]
            coded = encode_blocks(blocks)
            self.stream.write(struct.pack("<II", len(blocks), len(ended)))
            table = [(len(b), len(c), zlib.crc32(b.tobytes())) for b, c in zip(blocks, coded, strict=True)]
            self.stream.write(np.array(table, dtype="<u4").tobytes())
            self.stream.write(np.array(ended, dtype="<i8").tobytes())
            self.stream.write(b"".join(coded))


def read_token_file(stream) -> Iterator[tuple[int, bytes]]:
    """Each document's id and ids, group by group; a damaged block raises an error."""

    def exactly(size: int) -> bytes:
        found = stream.read(size)
        if len(found) != size:
            raise ValueError("the token file ends early")
        return found

    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    carried = b""
    while head := stream.read(8):
        n_blocks, n_docs = struct.unpack("<II", head)
        table = np.frombuffer(exactly(12 * n_blocks), dtype="<u4").reshape(-1, 3).tolist()
        docs = np.frombuffer(exactly(16 * n_docs), dtype="<i8").reshape(-1, 2).tolist()
        blocks = decode_blocks([exactly(size) for _, size, _ in table], [n for n, _, _ in table])
        parts = [block.astype("<u4").tobytes() for block in blocks]
        if any(zlib.crc32(part) != check for part, (_, _, check) in zip(parts, table, strict=True)):
            raise ValueError("a block of the token file doesn't match its checksum")
        carried = b"".join([carried, *parts])
        at = 0
        for doc_id, n in docs:
            yield doc_id, carried[at:at + 4 * n]
            at += 4 * n
        carried = carried[at:]


def write_token_files(docs: DataFrame, definition: bytes, end_id: int, workspace: Workspace) -> DataFrame:
    """Write every text's ids, each followed by ``end_id``, in ascending ``doc_id`` order.

    Returns the files in order: ``path`` and ``first``, the number of ids in
    all files before. Null and empty texts hold the end id alone; rows with
    equal ids are ordered by text; other columns are ignored. One row per
    file passes through the driver.
    """
    ship_package(docs.sparkSession)
    folder = workspace.path("files")
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        name, total, encoder = f"part-{part:06d}.ids", 0, word_ids(definition)
        with whole_file(folder, name) as stream:
            writer = TokenFileWriter(stream)
            for slice_ in text_slices(frames, budget=SLICE_CHARS):
                for doc_id, ids in zip(slice_["doc_id"].tolist(), encoder.encode(slice_["text"].tolist()), strict=True):
                    writer.add(doc_id, ids + end)
                    total += len(ids) // 4 + 1
            writer.flush()
        yield pd.DataFrame({"part": [part], "path": [f"{folder}/{name}"], "n_ids": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = workspace.save(ordered.mapInPandas(write, "part int, path string, n_ids long"), "manifest")
    first, rows = 0, []
    for row in sorted(files.collect()):
        rows.append((row["path"], first))
        first += row["n_ids"]
    return docs.sparkSession.createDataFrame(rows, "path string, first long")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per document in ``files``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    ship_package(spark)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start in (row for frame in frames for row in zip(frame["path"], frame["first"], strict=True)):
            with reading(path) as stream:
                rows, held = [], 0
                for doc_id, ids in read_token_file(stream):
                    rows.append((doc_id, start, ids))
                    start += len(ids) // 4
                    held += len(ids)
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    return (files.repartitionByRange(max(1, files.count()), "first")
            .mapInPandas(read, "doc_id long, start long, ids binary"))
