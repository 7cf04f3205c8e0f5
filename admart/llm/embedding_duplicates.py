"""Near-duplicate embeddings by random hyperplanes and exact comparison.

1. Copies of a vector are searched as one vector that counts several times.
2. Random hyperplanes deal the vectors into cells, several times over.  How
   often depends on the number of planes alone: each link has both ends in one
   cell at least once with a probability of 1 - ``MISS_RATE`` or more, however
   many vectors lie close together.
3. All vectors of a cell are compared.  A link counts in the first deal that has
   both ends in one cell, so links are added up without being listed.

Large cells are compared in pairs of blocks, so a dense region is spread over
many tasks and loses no link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.common import linked_groups, read_table, saved

CELL, MISS_RATE = 2048, 0.001


def _unit(vectors: pa.ListArray) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _cell_rows(batches: Iterator[pa.RecordBatch], deals: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, codes = batch.column(1), np.zeros((len(batch), deals), np.int32)
        sizes = np.diff(vectors.offsets.to_numpy())
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            planes = np.random.default_rng(int(size)).normal(size=(int(size), deals * bits))
            sides = (_unit(vectors.take(pa.array(own))) @ planes > 0).reshape(len(own), deals, bits)
            codes[own] = (sides * (1 << np.arange(bits))).sum(axis=2)
        cells = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * deals), pa.array(codes.reshape(-1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), vectors, batch.column(2), cells], names=["id", "vector", "copies", "cells"])


def _lowest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, the lowest one reachable over the links."""
    lowest = np.arange(size)
    while True:
        low = np.minimum(lowest[left], lowest[right])
        new = lowest.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def _link_rows(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """For each member of two blocks of a cell that has links in no earlier deal:
    their number, and a member that is reachable over them."""
    for batch in batches:
        found = [(np.zeros(0, np.int64),) * 3]
        for group, deal, one, two in zip(batch.column("members"), *(batch.column(c).to_pylist() for c in ("deal", "one", "two"))):
            members = group.values
            ids, copies, block = (members.field(c).to_numpy() for c in ("id", "copies", "block"))
            cells = members.field("cells").flatten().to_numpy().reshape(len(ids), -1)
            units = _unit(members.field("vector"))
            rows, others = np.flatnonzero(block == one), np.flatnonzero(block == two)
            left, right = np.nonzero(units[rows] @ units[others].T >= threshold)
            left, right = rows[left], others[right]
            if one == two:
                left, right = left[left < right], right[left < right]
            for earlier in range(deal):
                apart = cells[left, earlier] != cells[right, earlier]
                left, right = left[apart], right[apart]
            links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
            linked = np.flatnonzero(links)
            found.append((ids[linked], ids[_lowest_reachable(len(ids), left, right)[linked]], links[linked].astype(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["id", "other", "n"])


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more, in double precision.

    Returns one row per input row: ``id_col``, ``n_links``, ``component_id``
    (smallest id reachable over links) and ``kept`` (whether it is its own).
    Ids must be distinct integers.  Vectors that are null, empty or zero, or
    hold null or non-finite numbers, link with nothing; so do vectors of
    different lengths.  Every link reported is exact, and up to ``CELL``
    vectors all links are found.  In larger tables a link at the threshold is
    missed with a probability of ``MISS_RATE`` at most, a closer one more
    rarely; ``link_recall`` measures the share found.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    distinct = saved(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "vector", "copies"))
    bits = max(math.ceil(math.log2(max(distinct.count(), 1) / CELL)), 0)
    together = (1 - math.acos(threshold) / math.pi) ** bits
    deals = math.ceil(math.log(MISS_RATE) / math.log(1 - together)) if together < 1 else 1
    dealt = saved(distinct.mapInArrow(partial(_cell_rows, deals=deals, bits=bits), f"id long, vector {distinct.schema['vector'].dataType.simpleString()}, copies long, cells array<int>"))
    cell = [F.size("vector").alias("length"), F.posexplode("cells").alias("deal", "cell")]
    keys = ["length", "deal", "cell"]
    large = dealt.select(*cell).groupBy(*keys).agg(F.ceil(F.count("*") / (2 * CELL)).alias("blocks")).where("blocks > 1")
    placed = (dealt.select("*", *cell).join(F.broadcast(large), keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    compared = (placed.groupBy(*keys, F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"))
                .agg(F.collect_list(F.struct("id", "vector", "copies", "cells", "block")).alias("members")).select("deal", "one", "two", "members"))
    links = saved(compared.mapInArrow(partial(_link_rows, threshold=threshold), "id long, other long, n long"))
    groups = linked_groups(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = (distinct.join(groups, "id", "left").join(counted, "id", "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group_id", "id").alias("group_id")))
    component = F.coalesce("group_id", "id")
    return (rows.join(found, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def link_recall(vectors: DataFrame, found: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                threshold: float = 0.9, every: int = 100, max_queries: int = 10_000) -> float:
    """Audit: links found for the vectors whose id is divisible by ``every``, as
    a share of those that a comparison with all vectors finds.  Vectors must be
    of one length and finite; more than ``max_queries`` queries are refused."""
    asked = vectors.where(F.col(id_col) % every == 0).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).limit(max_queries + 1).toArrow()
    if len(asked) > max_queries:
        raise ValueError(f"more than {max_queries} queries; choose a larger step than {every}")
    ids, units = asked.column("id").to_numpy(), _unit(asked.column("vector").combine_chunks())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = (units @ _unit(batch.column(1)).T >= threshold) & (ids[:, None] != batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([int(linked.sum())])], names=["n"])

    there = vectors.select(id_col, vector_col).mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0
    got = found.where(F.col(id_col) % every == 0).agg(F.sum("n_links")).first()[0] or 0
    return got / there if there else 1.0


def group_near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
