"""Tokenizing operators against the public tokenizer libraries, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.merges import merge_vocabulary
from basketry.llm.piece_codec import encode_pieces
from basketry.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from basketry.llm.text_jobs import PIECE_MODEL, WORD_TOKENIZER, read_vocabulary
from basketry.llm.token_counts import count_tokens, counting_transducer
from basketry.llm.token_files import WordIds, cut_pieces, read_token_file, read_token_files, write_token_files
from basketry.sources.storage import Workspace

ALPHABETS = ("ab c▁é漢字かな🙂\0\n\tthe in on er123'<s>", "aab ", "thein", "lo wer", "漢字かな", "\n =-_*", "\x1c  xΣ²")
TEXTS = ["", " ", "  two  spaces ", "Plain text, twice.", "Plain text, twice.", "<s> </s> <|endoftext|> <0x41>",
         "ΟΔΟΣ ß ﬁ é ́x", "word " * 30_000, "x" * 70_000, "a\r\nb\x0bc\x1cd"]


def random_texts(n: int) -> list[str]:
    choose = random.Random(3)
    return ["".join(choose.choices(choose.choice(ALPHABETS), k=choose.randint(0, 90))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text) for n, text in enumerate(TEXTS + random_texts(200))] + [(500, None), (501, "twice"), (501, "twice")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("other")).repartition(3)


def test_pieces_equal_the_library(spark, docs):
    model = read_vocabulary(PIECE_MODEL)
    library = merge_vocabulary(model).library
    found = {r["doc_id"]: r for r in encode_pieces(docs, model).collect()}
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, model).collect()}
    for row in docs.collect():
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[row["doc_id"]]["ids"], "<u4").tolist() == ids
        assert found[row["doc_id"]]["decoded"] == library.decode(ids)
        assert counts[row["doc_id"]] == len(ids) - 2


def test_ids_stay_exact_beside_a_null(spark):
    model, ids = read_vocabulary(PIECE_MODEL), {None, 2 ** 60 + 1}
    docs = spark.createDataFrame([(n, "text") for n in ids], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in encode_pieces(docs, model).collect()} == ids
    assert {r["doc_id"] for r in count_tokens(docs, model).collect()} == ids


def test_counts_don_t_depend_on_chunks():
    transducer = counting_transducer(read_vocabulary(PIECE_MODEL))
    for text in random_texts(2000):
        expected = len(transducer.vocabulary.library.encode(text))
        assert {transducer.running_counts(text, size)[-1] for size in (1, 3, 7, 1000)} == {expected}


@pytest.mark.parametrize("blocks", [[], [[]], [[65535] * BLOCK_IDS, [0, 1, 2], [7], []],
                                    [list(range(0, 65536, 64)), [5, 5, 5, 5], [5, 6] * 2]])
def test_range_coder_round_trip(blocks):
    blocks = [np.array(block, dtype=np.int64) for block in blocks]
    assert [b.tolist() for b in decode_blocks(encode_blocks(blocks), list(map(len, blocks)))] == [
        b.tolist() for b in blocks]


def test_words_encoded_in_runs_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        encoder = WordIds(file.read())
    texts = ["", "|", "a|b | c||", "<|endoftext|> x<|startoftext|>y", "e\u0301 \uff5c \u2223", "x\x0by\x0cz\x1f |", "it's 12,3|4"]
    assert encoder.encode(texts) == [np.array(encoder.ids(text), dtype="<u4").tobytes() for text in texts]


def test_new_words_of_plain_characters_are_encoded_by_their_pieces():
    """Made-up texts of letters, digits and signs; only texts with other characters need the whole tokenizer."""
    encoder = WordIds(read_vocabulary(WORD_TOKENIZER))
    choose = random.Random(8)
    texts = ["".join(choose.choices("abcSTREVMÉÀß.,>|/w=12é  ", k=choose.randint(0, 40))) for _ in range(3000)]
    mixed = [text.replace("a", "'").replace("b", "<|endoftext|>").replace("c", "\u0301") for text in texts]
    for sample in (texts, mixed):
        assert encoder.encode(sample) == [np.array(encoder.ids(text), dtype="<u4").tobytes() for text in sample]
    encoder.tokenizer = None
    assert len(encoder.encode(["Wörter, neue"])[0]) >= 12


def test_texts_are_cut_into_pieces_that_repeat():
    text = "Ab, ab12 \n ÀB×é it's\tÉté..".encode()
    starts, pieces = cut_pieces(text)
    assert [piece.decode() for piece in pieces.to_pylist()] == ["ab", ",", "ab", "1", "2", "ÀB×é", "it's", "été", ".."]
    assert starts.tolist()[:5] == [0, 2, 4, 6, 7]
    assert [piece.decode() for piece in cut_pieces(text, plain=False)[1].to_pylist()] == text.decode().split()
    assert len(cut_pieces(b"")[1]) == len(cut_pieces(b" \n")[1]) == 0
    encoder = WordIds(read_vocabulary(WORD_TOKENIZER))
    encoder.encode(["Ab, ab", "", "AB ab,ab"])
    assert encoder.known.keys() == {b"ab", b","}


def test_token_files_equal_the_library(spark, docs, tmp_path):
    tokenizer = Tokenizer.from_buffer(definition := read_vocabulary(WORD_TOKENIZER))
    files = write_token_files(docs, definition, 2, Workspace(spark, "t-token-files"))
    found = [(r["doc_id"], r["start"], zlib.crc32(r["ids"])) for r in
             read_token_files(spark, files).orderBy("doc_id", "start").collect()]
    expected, start = [], 0
    for row in docs.orderBy("doc_id").collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        expected.append((row["doc_id"], start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    path = files.first()["path"].removeprefix("file:")
    damaged = tmp_path / "damaged.ids"
    content = bytearray(open(path, "rb").read())
    content[-1] ^= 255
    content[-9] ^= 255
    damaged.write_bytes(content)
    with open(damaged, "rb") as stream, pytest.raises(ValueError, match="checksum"):
        list(read_token_file(stream))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_pieces(empty, read_vocabulary(PIECE_MODEL)).count() == 0
    assert count_tokens(empty, read_vocabulary(PIECE_MODEL)).count() == 0
    files = write_token_files(empty, read_vocabulary(WORD_TOKENIZER), 2, Workspace(spark, "t-no-tokens"))
    assert read_token_files(spark, files).count() == 0
    assert os.environ["TOKENIZER_DIR"]


def test_range_coder_spends_fewer_bits_on_small_ids():
    small = np.random.default_rng(3).permutation(BLOCK_IDS) % 256
    assert 8 * len(encode_blocks([small])[0]) < 10 * BLOCK_IDS


def test_range_coder_follows_id_frequencies():
    """Made-up ids of which a few are very common: their entropy is about 5.5 bits."""
    ids = (np.random.default_rng(4).zipf(1.5, 64 * BLOCK_IDS) * 997) % 40_000
    counts = np.unique(ids, return_counts=True)[1]
    entropy = -(counts * np.log2(counts / len(ids))).sum()
    coded = encode_blocks(list(ids.reshape(64, BLOCK_IDS)))
    assert 8 * sum(map(len, coded)) < 1.3 * entropy
