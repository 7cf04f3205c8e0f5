"""Encode texts to SentencePiece ids and decode them, on the tokenizers library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers

from admart.llm.chunk_encoder import ChunkEncoder
from admart.llm.common import read_table
from admart.llm.piece_model import MARK, PieceModel, build_tokenizer, parse_model

PIECE_CHARS = 500_000


@lru_cache(maxsize=1)
def _model(model_file: str) -> PieceModel:
    with open(model_file, "rb") as file:
        return parse_model(file.read())


@lru_cache(maxsize=1)
def _tokenizer(model_file: str) -> Tokenizer:
    return build_tokenizer(_model(model_file))


@lru_cache(maxsize=1)
def _part_encoder(model_file: str) -> ChunkEncoder | None:
    """A remembering encoder where it may be used: the model leaves spaces as
    they are and has no piece with a space inside."""
    model = _model(model_file)
    inside = any(MARK in text.lstrip(MARK) for text, _, _ in model.pieces)
    if inside or model.chars_map or model.remove_extra_spaces or not model.dummy_prefix:
        return None
    # Parts come with their own leading space, so no further one is put first.
    parts = build_tokenizer(model)
    parts.normalizer = normalizers.Replace(" ", MARK)
    return ChunkEncoder(parts, MARK, opening_space=True, max_parts=200_000)


def _encode(texts: pa.Array, model_file: str) -> tuple[np.ndarray, np.ndarray]:
    if encoder := _part_encoder(model_file):
        return encoder.encode(texts)
    found = [np.array(e.ids, np.uint32) for e in _tokenizer(model_file).encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
    return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(ids) for ids in found], np.int64)


def _decode(ids: pa.Array, model_file: str) -> pa.Array:
    # One by one: threads cost more here than they save, as tasks share the cores.
    decode = _tokenizer(model_file).decode
    return pa.array([decode(own or [], skip_special_tokens=False) for own in ids.to_pylist()], pa.string())


def _encode_rows(batches: Iterator[pa.RecordBatch], model_file: str, at: int, decode: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column(at)), 0).to_numpy()
        start = 0
        while start < len(batch):
            end = start + max(int(np.searchsorted(np.cumsum(sizes[start:]), PIECE_CHARS, "right")), 1)
            own = batch.slice(start, end - start)
            ids, counts = _encode(own.column(at).fill_null(""), model_file)
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
            added = {"__pieces": lists} | ({"__text": _decode(lists, model_file)} if decode else {})
            yield pa.RecordBatch.from_arrays([*own.columns, *added.values()], names=[*own.schema.names, *added])
            start = end


def encode_pieces(texts: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids",
                  decoded_col: str | None = None) -> DataFrame:
    """Add the SentencePiece ids of each whole text as ``ids_col`` and, if asked
    for, the text that they decode to as ``decoded_col``, in the same pass.

    All rows and columns stay; columns already called so are replaced.  A null
    or empty text gives an empty list.  ``model_file`` must be readable on all
    executors."""
    texts = texts.drop(ids_col, *([decoded_col] if decoded_col else []))
    added = [T.StructField("__pieces", T.ArrayType(T.IntegerType())), *([T.StructField("__text", T.StringType())] if decoded_col else [])]
    task = partial(_encode_rows, model_file=model_file, at=texts.columns.index(text_col), decode=decoded_col is not None)
    encoded = texts.mapInArrow(task, T.StructType([*texts.schema.fields, *added])).withColumnRenamed("__pieces", ids_col)
    return encoded.withColumnRenamed("__text", decoded_col) if decoded_col else encoded


def decode_pieces(tokens: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the ids in ``ids_col`` stand for; null ids give ''."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                own = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*own.columns, _decode(own.column(at), model_file)], names=[*own.schema.names, "__text"])

    tokens = tokens.drop(text_col)
    at = tokens.columns.index(ids_col)
    schema = T.StructType([*tokens.schema.fields, T.StructField("__text", T.StringType())])
    return tokens.mapInArrow(decode, schema).withColumnRenamed("__text", text_col)


def encode_and_decode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode them again and report, for each, its ids,
    their number and whether the decoded text is the original."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = encode_pieces(documents, model_file, decoded_col="decoded")
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))
