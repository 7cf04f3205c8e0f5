"""Token files and SentencePiece ids against the libraries' own results."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from admart.llm.packed_tokens import pack, read_token_files, unpack, write_token_files
from admart.llm.piece_tokens import decode_pieces, encode_pieces
from admart.session import new_work_dir

# Made up for the test: odd white space, scripts, marks and control strings.
TEXTS = ["The cat sat on the mat", None, "", " ", "  two  spaces ", "a\n b\n\nc", "\tx", "日本語 と 😀 é é", "<s> </s> <unk>",
         "▁ a▁b", "a b c d", "don't we'll 12 345 !? ...", "same words same words same words", "x" * 5000, "long text " * 20000]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 40000), st.integers(0, 2**32 - 1)), max_size=5000))
def test_packing_round_trip(ids):
    ids = np.array(ids, np.uint32)
    words, block_words, escapes, _ = pack(ids)
    assert unpack(words, block_words, escapes, len(ids)).tolist() == ids.tolist()


def table(spark):
    return spark.createDataFrame([(i * 7 % 15, text, "x", 1) for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string, part int").repartition(4)


def test_token_files_hold_the_ids_in_order(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_work_dir(spark, "tokens")
    write_token_files(table(spark), path, file)
    tokenizer, start, expected = Tokenizer.from_file(file), 0, {}
    for doc_id, text in sorted((i * 7 % 15, text or "") for i, text in enumerate(TEXTS)):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in read_token_files(spark, path).collect()} == expected


def test_pieces_match_sentencepiece(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = decode_pieces(encode_pieces(table(spark), file), file).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.piece_ids == original.encode(row.text or "")
        assert row.decoded == original.decode(row.piece_ids)
        assert row.ids == "x"


def field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer; all lengths and numbers here are small."""
    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)
    if isinstance(value, float):
        return varint(number * 8 + 5) + struct.pack("<f", value)
    return varint(number * 8) + varint(value) if isinstance(value, int) else varint(number * 8 + 2) + varint(len(value)) + value


def test_unigram_scores_and_byte_fallback(spark, tmp_path):
    # A tiny model written by hand: special pieces, bytes, letters and words.
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256))]
    pieces += [(text, score, 1) for text, score in [("▁", -3.0), ("▁the", -1.5), ("▁cat", -2.0), ("▁ca", -2.5), ("ts", -2.5), ("cat", -2.75),
                                                    *((letter, -5.0 - k / 8) for k, letter in enumerate("abcdefghijklmnopqrstuvwxyz"))]]
    data = b"".join(field(1, field(1, text.encode()) + field(2, score) + field(3, kind)) for text, score, kind in pieces)
    data += field(2, field(3, 1) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0))
    file = tmp_path / "unigram.model"
    file.write_bytes(data)
    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = ["the cats", "the cat sat", "é😀 the", "", None, "thecat  cats"]
    rows = encode_pieces(spark.createDataFrame([(t,) for t in texts], "text string"), str(file), decoded_col="back").collect()
    for row in rows:
        assert row.piece_ids == original.encode(row.text or "")
        assert row.back == (row.text or "")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_pieces(empty, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
    path = new_work_dir(spark, "tokens")
    write_token_files(empty, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert read_token_files(spark, path).count() == 0
