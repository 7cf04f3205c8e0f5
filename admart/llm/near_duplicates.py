"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A text is the set of its distinct word shingles.  Two texts are linked when
their sets have a Jaccard similarity of ``similarity`` or more; documents
reachable over links form a group.

1. Texts with equal sets form a class; only the class's smallest id goes on.
2. A signature keeps 14 bits of each of 32 minima.  It is cut into 8 chunks of
   4 positions.  Two signatures that differ in at most 15 positions have a
   chunk with at most one difference (pigeonhole), so each chunk is filed
   under the 4 keys that leave out one of its positions.  All such pairs share
   a key; a pair at similarity 0.8 lies within that distance with a
   probability of 0.9998.
3. Texts under one key are not all paired.  For some rounds each is compared
   with one text picked from its key, and texts already in one group are left
   out; at last, what still shares a key without sharing a group is paired in
   full.  No link that joins two groups is lost, and a large group of copies
   costs a few comparisons for each member instead of one for each pair.
   In this last step a pair is made under its first shared key only, and only
   if parity sketches allow a link: a set's sketch holds, for each of 1024
   bins, whether an odd number of its shingles fall there.  Every bin that
   differs between two sets stands for at least one shingle that only one of
   them has, so no link is lost.
4. A pair counts only after its full shingle sets have been compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.common import linked_groups, read_table, saved
from admart.llm.words import hashed_words, mix

CHUNKS, CHUNK_WIDTH = 8, 4
POSITIONS = CHUNKS * CHUNK_WIDTH
# With one error allowed in a chunk, pigeonhole finds every pair up to here.
MAX_DISTANCE = 2 * CHUNKS - 1
PICK_ROUNDS = 2
CELL_PAIRS = 5_000
PARITY_BINS = 1024

_SCALE = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFT = mix(np.arange(101, POSITIONS + 101, dtype=np.uint64))


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, sorted.  A text with fewer words is
    one shingle; one without words has none."""
    factors = mix(np.arange(1001, 1001 + shingle_words, dtype=np.uint64)) | np.uint64(1)
    for _, bounds, words, _ in hashed_words(texts):
        length = max(len(words) - shingle_words + 1, 0)
        shingles = np.zeros(length, np.uint64)
        for k in range(shingle_words):
            shingles += words[k:k + length] * factors[k]
        shingles = mix(shingles)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            n = end - start
            if n >= shingle_words:
                own = np.sort(shingles[start:end - shingle_words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            else:
                short = (words[start:end] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)
                yield mix(np.full(min(n, 1), short, np.uint64))


def _signature(own: np.ndarray) -> np.ndarray:
    """14 bits of the smallest value under each of the hash functions."""
    lowest = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(own), 4096):
        part = own[start:start + 4096]
        lowest = np.minimum(lowest, (part[None, :] * _SCALE[:, None] + _SHIFT[:, None]).min(axis=1))
    return mix(lowest) >> np.uint64(50)


def _parity(own: np.ndarray) -> np.ndarray:
    """For each bin, whether an odd number of shingles fall there, as bits."""
    odd = np.bincount((own % np.uint64(PARITY_BINS)).astype(np.int64), minlength=PARITY_BINS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


# A long holds a chunk: 4 lanes of 15 bits, the highest bit of each left free.
LANE_BITS = 15
_LANES = np.arange(CHUNK_WIDTH, dtype=np.uint64) * np.uint64(LANE_BITS)


def _signature_rows(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, classes, signatures, parities = [], [], [], []
        for own in _shingle_sets(batch.column(1), shingle_words):
            counts.append(len(own))
            classes.append((int(own.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(own + np.uint64(7))))))
            signatures.append((_signature(own).reshape(CHUNKS, CHUNK_WIDTH) << _LANES).sum(axis=1, dtype=np.uint64))
            parities.append(_parity(own))
        chunks = np.array(signatures, np.uint64).reshape(-1).view(np.int64)
        bins = np.array(parities, np.int64).reshape(-1)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(counts, pa.int64()),
            pa.array(np.array(classes, np.uint64).reshape(-1, 2)[:, 0].view(np.int64) if classes else [], pa.int64()),
            pa.array(np.array(classes, np.uint64).reshape(-1, 2)[:, 1].copy().view(np.int64) if classes else [], pa.int64()),
            pa.ListArray.from_arrays(np.arange(0, len(chunks) + 1, CHUNKS, dtype=np.int32), pa.array(chunks, pa.int64())),
            pa.ListArray.from_arrays(np.arange(0, len(bins) + 1, PARITY_BINS // 64, dtype=np.int32), pa.array(bins, pa.int64())),
        ], names=["id", "n_shingles", "class_a", "class_b", "signature", "parity"])


def _set_rows(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [own.tobytes() for own in _shingle_sets(batch.column(1), shingle_words)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _similar_pairs(pairs: pd.DataFrame, sets: pd.DataFrame, percent: int) -> pd.DataFrame:
    own = {key: np.frombuffer(value, np.uint64) for key, value in zip(sets["id"], sets["shingles"])}
    keep = []
    for one, other in zip(map(own.get, pairs["a"]), map(own.get, pairs["b"])):
        common = len(np.intersect1d(one, other, assume_unique=True))
        keep.append(100 * common >= percent * (len(one) + len(other) - common))
    return pairs.loc[np.array(keep, bool), ["a", "b"]]


def _chunk_keys() -> Column:
    """The keys of a signature, with their numbers: for every chunk, one
    without each position."""
    return F.posexplode(F.expr("array(" + ", ".join(
        f"xxhash64({chunk * CHUNK_WIDTH + lane}, signature[{chunk}] & ~shiftleft(32767L, {LANE_BITS * lane}))"
        for chunk in range(CHUNKS) for lane in range(CHUNK_WIDTH)) + ")"))


def _chunk_distance(chunk: int) -> str:
    """In how many positions of a chunk the rows ``l`` and ``r`` differ."""
    # Adding 2^14 - 1 to a lane sets its free bit unless the lanes were equal.
    fill, free = (sum(bits << LANE_BITS * lane for lane in range(CHUNK_WIDTH)) for bits in (0x3FFF, 0x4000))
    return f"bit_count(((l.signature[{chunk}] ^ r.signature[{chunk}]) + {fill}L) & {free}L)"


def _first_shared_key() -> Column:
    """Whether no key before that of row ``l`` is shared by ``l`` and ``r``."""
    chunk = f"CAST(l.slot div {CHUNK_WIDTH} AS int)"
    earlier = " AND ".join(f"({chunk} <= {number} OR {_chunk_distance(number)} > 1)" for number in range(CHUNKS - 1))
    # Equal chunks share all of their keys, others the one without the difference.
    return F.expr(f"(l.slot % {CHUNK_WIDTH} = 0 OR l.signature[{chunk}] <> r.signature[{chunk}]) AND {earlier}")


def _few_odd_bins(percent: int) -> Column:
    """Whether the parity sketches of rows ``l`` and ``r`` allow a link."""
    differing = " + ".join(f"bit_count(l.parity[{k}] ^ r.parity[{k}])" for k in range(PARITY_BINS // 64))
    return F.expr(f"({differing}) * {100 + percent} <= (l.n_shingles + r.n_shingles) * {100 - percent}")


def _comparable(percent: int) -> Column:
    """Whether set sizes and signatures of rows ``l`` and ``r`` allow a link."""
    distance = " + ".join(map(_chunk_distance, range(CHUNKS)))
    return F.expr(f"least(l.n_shingles, r.n_shingles) * 100 >= greatest(l.n_shingles, r.n_shingles) * {percent} "
                  f"AND {distance} <= {MAX_DISTANCE}")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar.

    Pairs are dealt into cells by the hashes of both ends, some thousand to a
    cell, so a text's set goes once to each cell instead of once to each pair."""
    pairs = saved(pairs.distinct())
    sides = math.ceil(math.sqrt(max(pairs.count(), 1) / CELL_PAIRS))
    dealt = pairs.withColumn("cell", F.pmod(F.xxhash64("a"), F.lit(sides)) * sides + F.pmod(F.xxhash64("b"), F.lit(sides)))
    needed = dealt.select("cell", F.col("a").alias("id")).union(dealt.select("cell", "b")).distinct()
    needed = needed.join(sets, "id").select(F.col("cell").alias("home"), "id", "shingles")
    return dealt.groupBy("cell").cogroup(needed.groupBy("home")).applyInPandas(
        lambda left, right: _similar_pairs(left, right, percent), "a long, b long")


def near_duplicate_groups(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group near-duplicate texts.

    Returns one row per input row: ``id_col``, ``n_shingles`` (set size),
    ``component_id`` (smallest id of the group) and ``kept`` (whether the row
    is that one).  Ids must be distinct integers.  Null and wordless texts have
    an empty set and stand alone; repeated texts share a group; other columns
    are ignored.  An empty table gives an empty result.
    """
    percent = round(100 * similarity)
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(rows.mapInArrow(
        partial(_signature_rows, shingle_words=shingle_words),
        "id long, n_shingles long, class_a long, class_b long, signature array<long>, parity array<long>"))
    classes = (signed.where("n_shingles > 0").groupBy("n_shingles", "class_a", "class_b")
               .agg(F.min("id").alias("id"), F.min_by(F.struct("signature", "parity"), "id").alias("own"), F.count("*").alias("members"))
               .select("n_shingles", "class_a", "class_b", "id", "own.*", "members"))
    classes = saved(classes)
    keys = classes.select("id", _chunk_keys().alias("slot", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keys = saved(keys.join(shared, "key").select("key", "slot", "id"))
    candidates = keys.select("id").distinct()
    sets = saved(rows.join(candidates, "id", "left_semi")
                 .mapInArrow(partial(_set_rows, shingle_words=shingle_words), "id long, shingles binary"))

    brief = classes.select("id", "n_shingles", "signature", "parity")
    pair = [F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")]
    links, groups = None, None
    for turn in range(PICK_ROUNDS + 1):
        open_keys = keys.withColumn("group_id", F.col("id"))
        if groups is not None:
            open_keys = (keys.join(groups, "id", "left")
                         .select("key", "slot", "id", F.coalesce("group_id", "id").alias("group_id")))
            mixed = (open_keys.groupBy("key").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"))
                     .where("low < high").select("key"))
            open_keys = open_keys.join(mixed, "key", "left_semi")
        picking = turn < PICK_ROUNDS
        rows_by_key = saved(open_keys.join(brief.drop("parity") if picking else brief, "id"))
        others, possible = rows_by_key, _comparable(percent)
        if picking:
            order = F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn))
            others = (rows_by_key.groupBy("key").agg(F.min_by(F.struct("id", "group_id", "n_shingles", "signature"), order).alias("pick"))
                      .select("key", "pick.*"))
        else:
            possible = possible & _first_shared_key() & _few_odd_bins(percent)
        apart = "l.group_id <> r.group_id" if picking else "l.group_id < r.group_id"
        pairs = (rows_by_key.alias("l").join(others.alias("r"), (F.col("l.key") == F.col("r.key")) & F.expr(apart) & possible)
                 .select(*pair))
        found = saved(_confirmed(pairs, sets, percent))
        links = found if links is None else links.union(found)
        groups = linked_groups(links)
        links = groups.select(F.col("id").alias("a"), F.col("group_id").alias("b"))

    merged = classes.where("members > 1").select("n_shingles", "class_a", "class_b", F.col("id").alias("first_id"))
    component = F.coalesce("group_id", "first_id", "id")
    return (signed.drop("signature", "parity").join(merged, ["n_shingles", "class_a", "class_b"], "left")
            .withColumn("first_id", F.coalesce("first_id", "id"))
            .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)
