"""Remove passages that stand earlier in the corpus, by relative Lempel-Ziv parsing.

Texts are factored against all other texts, which are the reference.  So that a
text needs to meet only the parts of the reference that it can match:

1. Every text is cut into blocks at places that depend on the words alone.  Each
   window of ``window_words`` words has an anchor, the 5 words in it with the
   lowest hash; the windows of one anchor are a block.  Equal windows have equal
   anchors, wherever they stand.
2. The index of the reference holds each anchor and the first document with it.
   Blocks whose anchor no other document has match nothing.
3. A text is parsed from block to block.  Blocks that an earlier document has as
   they are continue a factor, so a copied passage is mostly found block by block.
4. A factor begins and ends inside a block, which then has a known anchor but
   words of its own.  There the windows are looked up one by one.

A window counts as a duplicate if its words start earlier: in a document with a
smaller id or before it in the same text.  Only hashes are compared between
documents, and for each of them only the smallest id, so a passage that very many
documents share costs no task more than its part of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.common import read_table, saved
from admart.llm.words import hashed_words, mix, span_hashes

ANCHOR_WORDS = 5
# The keys with most rows are joined without moving these rows.
FREQUENT_KEYS = 100_000


@dataclass
class Blocks:
    """The windows of some texts (first word and hash), and the blocks that they
    form: each window's block, and each block's text, anchor and words as hashes."""
    places: np.ndarray
    windows: np.ndarray
    block_of: np.ndarray
    docs: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray


def cut_blocks(words: np.ndarray, bounds: np.ndarray, window_words: int) -> Blocks:
    """Cut texts laid end to end, the k-th from word ``bounds[k]`` on."""
    doc_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    seed_words = min(ANCHOR_WORDS, window_words)
    at = np.arange(max(len(words) - seed_words + 1, 0))
    seeds = span_hashes(words, at, at + seed_words)
    # The lowest seed of each window, the first of equal ones, by doubling spans.
    lowest, span, wanted = seeds, 1, window_words - seed_words + 1
    while span < wanted:
        step = min(span, wanted - span)
        later = lowest[step:] < lowest[:-step]
        at, lowest = np.where(later, at[step:], at[:-step]), np.where(later, lowest[step:], lowest[:-step])
        span += step
    count = max(len(words) - window_words + 1, 0)
    places = np.flatnonzero(doc_of[:count] == doc_of[len(words) - count:])
    at = at[places]
    begins = np.concatenate(([True], (np.diff(at) != 0) | (np.diff(places) != 1)))[:len(places)]
    first = places[begins]
    last = places[np.append(begins[1:], True)] if len(places) else first
    return Blocks(places, span_hashes(words, places, places + window_words), np.cumsum(begins) - 1, doc_of[first],
                  seeds[at[begins]], span_hashes(words, first, last + window_words))


def _lists(values: np.ndarray, docs: np.ndarray, n_docs: int) -> pa.Array:
    """Hashes as one list for each text."""
    offsets = np.searchsorted(docs, np.arange(n_docs + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _block_rows(batches: Iterator[pa.RecordBatch], window_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, bounds, words, _ in hashed_words(batch.column(1), fold_case=False):
            n, blocks = len(bounds) - 1, cut_blocks(words, bounds, window_words)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), _lists(blocks.anchors, blocks.docs, n), _lists(blocks.contents, blocks.docs, n)],
                                             names=["id", "anchor", "content"])


def _marked(hashes: np.ndarray, docs: np.ndarray, marks: pa.Array) -> np.ndarray:
    """Which hashes are in the list of their text."""
    sizes = np.diff(marks.offsets.to_numpy())
    of_text = lambda values, doc: mix(values + mix(doc.astype(np.uint64) + np.uint64(1)))
    known = of_text(marks.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(marks)), sizes))
    return np.isin(of_text(hashes, docs), known)


def _window_rows(batches: Iterator[pa.RecordBatch], window_words: int) -> Iterator[pa.RecordBatch]:
    """The windows of the blocks that are listed beside each text."""
    for batch in batches:
        for row, bounds, words, _ in hashed_words(batch.column(1), fold_case=False):
            n, blocks = len(bounds) - 1, cut_blocks(words, bounds, window_words)
            asked = _marked(blocks.contents, blocks.docs, pa.concat_arrays([batch.column(2).slice(row, n)]))[blocks.block_of]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), _lists(blocks.windows[asked], blocks.docs[blocks.block_of[asked]], n)], names=["id", "content"])


def _kept_rows(batches: Iterator[pa.RecordBatch], window_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for row, bounds, words, _ in hashed_words(batch.column(1), fold_case=False):
            n, blocks = len(bounds) - 1, cut_blocks(words, bounds, window_words)
            marks, docs = pa.concat_arrays([batch.column(2).slice(row, n)]), blocks.docs[blocks.block_of]
            known = _marked(blocks.contents, blocks.docs, marks)[blocks.block_of] | _marked(blocks.windows, docs, marks)
            # A window that stands before in its own text.
            own = mix(blocks.windows + mix(docs.astype(np.uint64)))
            order = np.argsort(own, kind="stable")
            known[order[1:][own[order[1:]] == own[order[:-1]]]] = True
            covered = np.zeros(len(words) + 1, np.int64)
            covered[blocks.places[known]] += 1
            covered[blocks.places[known] + window_words] -= 1
            removed = np.cumsum(covered)[:-1] > 0
            n_removed = np.concatenate(([0], np.cumsum(removed)))
            n_removed = n_removed[bounds[1:]] - n_removed[bounds[:-1]]
            kept = []
            for text, begin, end, gone in zip(texts.slice(row, n).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), n_removed.tolist()):
                # Bytes are split at the same white space as the words above.
                parts = (text or b"").split()
                kept.append(b" ".join([parts[k] for k in np.flatnonzero(~removed[begin:end]).tolist()] if gone else parts))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(np.diff(bounds), pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept"])


def _join_index(rows: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Join rows with their keys' entries (``n``: how many rows a key has).  The
    most frequent keys, at most ``FREQUENT_KEYS``, are sent to the rows, so that no
    task gets all rows of one of them."""
    frequent = F.broadcast(index.orderBy(F.desc("n"), key).limit(FREQUENT_KEYS))
    return rows.join(frequent, key).unionByName(rows.join(frequent.select(key), key, "left_anti").join(index, key))


def drop_shared_passages(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 20) -> DataFrame:
    """Remove every word that a window of ``window_words`` words covers whose
    words also start earlier in the corpus.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by single spaces.  Words are taken apart at
    ASCII white space and compared as they are; windows are judged on the texts as
    given, not on what is left of them.  Ids are integers.  Rows with one id count
    as one document: none of them loses what another has.  Rows without an id are
    compared with themselves only.  Null and empty texts keep nothing; other
    columns are ignored.
    """
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = saved(rows.where("id IS NOT NULL").mapInArrow(partial(_block_rows, window_words=window_words), "id long, anchor array<long>, content array<long>"))
    # The index: for each anchor its first document, and whether all its blocks are alike.
    each = blocks.select("id", F.explode(F.arrays_zip("anchor", "content")).alias("block")).select("id", "block.anchor", "block.content")
    index = saved(each.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("content").alias("low"), F.max("content").alias("high"), F.count("*").alias("n"))
                  .where("first < last").select("anchor", "first", (F.col("low") == F.col("high")).alias("alike"), "n"))
    known = saved(_join_index(each, index, "anchor").where("NOT alike OR id > first").select("id", "content", "alike"))
    # Blocks that differ under one anchor: look up each as a whole, then, in the
    # first document that has it, its windows.
    mixed = known.where("NOT alike").select("id", "content")
    owners = mixed.groupBy("content").agg(F.min("id").alias("first"))
    asked = owners.groupBy(F.col("first").alias("id")).agg(F.collect_list("content").alias("asked"))
    windows = saved(rows.join(asked, "id").select("id", "text", "asked")
                    .mapInArrow(partial(_window_rows, window_words=window_words), "id long, content array<long>")
                    .select("id", F.explode("content").alias("content")))

    def repeated(of: DataFrame) -> DataFrame:
        first = saved(of.groupBy("content").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")).where("first < last"))
        return _join_index(of, first, "content").where("id > first").select("id", "content")

    marks = known.where("alike").select("id", "content").union(repeated(mixed)).union(repeated(windows))
    marks = marks.groupBy("id").agg(F.collect_set("content").alias("marks"))
    return (rows.join(marks, "id", "left").select("id", "text", F.coalesce("marks", F.array().cast("array<long>")).alias("marks"))
            .mapInArrow(partial(_kept_rows, window_words=window_words), "id long, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_col))


def report_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses, and a digest of what it keeps."""
    found = drop_shared_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
