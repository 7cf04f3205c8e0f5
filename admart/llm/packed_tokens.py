"""Token files: word-aligned packing of token ids in 64-bit words.

A word holds a selector in its highest 4 bits and as many ids as fit in equal
slots of the other 60 (``SLOTS``).  An id too large for the widest slot is
written as that slot filled with ones, and itself goes to the escapes.  Ids
are packed in blocks; every block's first word and first escape are stored, so
blocks are packed and unpacked side by side with array operations.

A token file is a Parquet file of row groups of documents: their ids, token
counts and packed tokens.  Files follow each other in ascending document order.
An index beside them says how many ids come before each row group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from admart.llm.chunk_encoder import ChunkEncoder
from admart.llm.common import read_table
from admart.session import new_work_dir

# Ids in a word and bits of each, by selector.
SLOTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15)]
ESCAPE = (1 << SLOTS[-1][1]) - 1
BLOCK_IDS = 1024
GROUP_CHARS = 4_000_000
# How many bits each number up to the escape mark needs.
_BITS = np.ceil(np.log2(np.arange(ESCAPE + 1) + 1)).astype(np.uint8)
FILE_SCHEMA = ("part int, group_no int, doc_ids array<long>, counts array<long>, words binary, "
               "block_words binary, escapes binary, block_escapes binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack unsigned 32-bit ids: (words, first word of each block, escapes,
    first escape of each block)."""
    blocks = -(-len(ids) // BLOCK_IDS)
    width = BLOCK_IDS + SLOTS[0][0]
    table = np.zeros((blocks, width), np.uint16)
    padded = np.zeros(blocks * BLOCK_IDS, np.uint32)
    padded[:len(ids)] = ids
    escaped = padded >= ESCAPE
    table[:, :BLOCK_IDS] = np.where(escaped, ESCAPE, padded).reshape(blocks, BLOCK_IDS)
    bits = _BITS[table]
    # The widest id among the next n, for each slot count n.
    choice = np.full(table.shape, len(SLOTS) - 1, np.uint8)
    widest, span = bits, 1
    for selector in range(len(SLOTS) - 2, -1, -1):
        count, room = SLOTS[selector]
        while span < count:
            step = min(span, count - span)
            moved = np.zeros_like(widest)
            moved[:, :width - step] = widest[:, step:]
            widest, span = np.maximum(widest, moved), span + step
        np.copyto(choice, selector, where=widest <= room)
    counts = np.array([count for count, _ in SLOTS])
    at, rows, picked = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(rows):
        selector = choice[rows, at[rows]]
        picked.append((rows, at[rows], selector))
        at[rows] += counts[selector]
        rows = rows[at[rows] < BLOCK_IDS]
    row, start, selector = (np.concatenate(x) if picked else np.zeros(0, np.int64) for x in (zip(*picked) if picked else ((), (), ())))
    order = np.lexsort((start, row))
    row, start, selector = row[order], start[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    flat, place = table.reshape(-1), row * width + start
    for number, (count, room) in enumerate(SLOTS):
        own = np.flatnonzero(selector == number)
        at, packed = place[own], np.zeros(len(own), np.uint64)
        for slot in range(count):
            packed |= flat.take(at + slot).astype(np.uint64) << np.uint64(slot * room)
        words[own] |= packed
    escapes_before = np.concatenate(([0], np.cumsum(escaped)))[:-1][::BLOCK_IDS] if blocks else np.zeros(0, np.int64)
    return (words, np.searchsorted(row, np.arange(blocks)).astype(np.uint32), padded[escaped],
            escapes_before.astype(np.uint32))


def unpack(words: np.ndarray, block_words: np.ndarray, escapes: np.ndarray, total: int) -> np.ndarray:
    """The first ``total`` ids of packed blocks.  Any run of blocks can be read
    alone, given its words and escapes."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([count for count, _ in SLOTS])[selector]
    before = np.cumsum(counts) - counts
    block = np.searchsorted(block_words, np.arange(len(words)), "right") - 1
    start = before - before[block_words][block] + block * BLOCK_IDS
    out = np.zeros(len(block_words) * BLOCK_IDS + SLOTS[0][0], np.uint32)
    # The last word of a block may have slots past its end; they are written
    # before the next block's own ids, so words go in from the last slot down.
    ends = (block + 1) * BLOCK_IDS
    for number, (count, room) in enumerate(SLOTS):
        own = np.flatnonzero(selector == number)
        for slot in range(count):
            fits = own[start[own] + slot < ends[own]]
            out[start[fits] + slot] = (words[fits] >> np.uint64(slot * room)) & np.uint64((1 << room) - 1)
    out = out[:total]
    out[out == ESCAPE] = escapes
    return out


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> ChunkEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return ChunkEncoder(Tokenizer.from_file(tokenizer_file), "Ġ")


def _file_rows(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encoder, part, group = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
    for batch in batches:
        doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("")
        sizes = pc.utf8_length(texts).to_pylist()
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars + sizes[end] <= GROUP_CHARS):
                chars += sizes[end]
                end += 1
            ids, counts = encoder.encode(texts.slice(start, end - start))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            packed = pack(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([group], pa.int32()),
                pa.array([doc_ids[start:end]], pa.list_(pa.int64())), pa.array([(counts + 1).tolist()], pa.list_(pa.int64())),
                *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                names=["part", "group_no", "doc_ids", "counts", "words", "block_words", "escapes", "block_escapes"])
            start, group = end, group + 1


def write_token_files(texts: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> None:
    """Encode whole texts and write their ids, each followed by ``end_id``, to
    token files below ``path`` in ascending order of the (distinct, integer)
    document ids.  A null text is an empty one; other columns are ignored.
    ``tokenizer_file`` must be readable on all executors."""
    (texts.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(partial(_file_rows, tokenizer_file=tokenizer_file, end_id=end_id), FILE_SCHEMA)
     .write.parquet(f"{path}/ids"))
    groups = (texts.sparkSession.read.schema(FILE_SCHEMA).parquet(f"{path}/ids")
              .select("part", "group_no", F.expr("aggregate(counts, 0L, (a, x) -> a + x)").alias("size")))
    # Running totals within each file, then over the files: one row for each.
    parts = groups.groupBy("part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("part", (F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size")).alias("part_start"))
    (groups.withColumn("before", F.sum("size").over(Window.partitionBy("part").orderBy("group_no")) - F.col("size"))
     .join(parts, "part").select("part", "group_no", (F.col("before") + F.col("part_start")).alias("group_start"))
     .write.parquet(f"{path}/index"))


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.array(row["counts"], np.int64)
            ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["block_words"], np.uint32),
                         np.frombuffer(row["escapes"], np.uint32), int(counts.sum()))
            ends = np.cumsum(counts)
            own = [ids[end - count:end].tobytes() for end, count in zip(ends.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["group_start"] + ends - counts), pa.array(counts),
                pa.array(own, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    # The index is a written table, so Spark knows whether it is small enough
    # to be sent to all tasks; if not, packed ids move, not unpacked ones.
    index = spark.read.schema("part int, group_no int, group_start long").parquet(f"{path}/index")
    return (spark.read.schema(FILE_SCHEMA).parquet(f"{path}/ids").join(index, ["part", "group_no"])
            .mapInArrow(_document_rows, "doc_id long, start long, n_tokens long, ids binary"))


def write_and_index_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files and list, as read back from them,
    each document's place, length and checksum."""
    path = new_work_dir(spark, "tokens")
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(read_table(spark, folder, "documents"), path, os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    return (read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
