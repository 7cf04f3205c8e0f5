"""Score documents by the pseudo-likelihood of a masked language model.

A small network sees two words on either side of a masked one and predicts its
class; a word's share of its class follows from how often the corpus has it.  A
document's score sums the log-probability of every word, each given both sides.

Word counts cover all documents.  So does training: every task fits the network
to masked words of its own documents, and Spark averages the weights over all
tasks, for two rounds over half of the documents each.  What reaches the
driver is the averaged network and a table of counts, both of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.common import read_table
from admart.llm.words import hashed_words, mix

SLOT_BITS, INPUTS, VECTOR, CLASSES = 18, 1 << 13, 16, 96
OFFSETS = (-2, -1, 1, 2)
MASKED_EVERY, STEP_WORDS, RATE, ROUNDS = 8, 1024, 0.5, 2
# Rows of the network: input vectors, a scale for each offset, output classes
# and, last, their bias in pieces of a vector's size.
OUTPUT_AT = INPUTS + len(OFFSETS)
BIAS_AT = OUTPUT_AT + CLASSES
ROWS = BIAS_AT + CLASSES // VECTOR


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _inputs(words: np.ndarray, doc_of: np.ndarray) -> np.ndarray:
    """For every word, the vectors' rows of the words around it; 0 at the edges."""
    own = (words % np.uint64(INPUTS - 1)).astype(np.int64) + 1
    around = np.zeros((len(words), len(OFFSETS)), np.int64)
    for k, offset in enumerate(OFFSETS):
        if len(words) > abs(offset):
            here, there = (slice(-offset, None), slice(None, offset)) if offset < 0 else (slice(None, -offset), slice(offset, None))
            around[here, k] = np.where(doc_of[here] == doc_of[there], own[there], 0)
    return around


def _predict(network: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer and the classes' log-probabilities."""
    hidden = np.tanh(np.einsum("nov,ov->nv", network[around], network[INPUTS:OUTPUT_AT]))
    logits = hidden @ network[OUTPUT_AT:BIAS_AT].T + network[BIAS_AT:].reshape(-1)
    logits -= logits.max(axis=1, keepdims=True)
    return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for _, _, words, _ in hashed_words(batch.column(0)):
            total += np.bincount(_slots(words), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])


def _train_rows(batches: Iterator[pa.RecordBatch], network: np.ndarray, classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    network, seen = network.copy(), 0
    for batch in batches:
        for _, bounds, words, _ in hashed_words(batch.column(0)):
            around = _inputs(words, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
            masked = np.flatnonzero(mix(words + np.arange(len(words), dtype=np.uint64)) % np.uint64(MASKED_EVERY) == 0)
            for begin in range(0, len(masked), STEP_WORDS):
                own = masked[begin:begin + STEP_WORDS]
                given, target = around[own], classes[_slots(words[own])]
                hidden, logs = _predict(network, given)
                wrong = np.exp(logs)
                wrong[np.arange(len(own)), target] -= 1
                wrong *= RATE / STEP_WORDS
                back = (wrong @ network[OUTPUT_AT:BIAS_AT]) * (1 - hidden**2)
                scales = network[INPUTS:OUTPUT_AT].copy()
                network[INPUTS:OUTPUT_AT] -= np.einsum("nv,nov->ov", back, network[given])
                network[OUTPUT_AT:BIAS_AT] -= wrong.T @ hidden
                network[BIAS_AT:] -= wrong.sum(axis=0).reshape(-1, VECTOR)
                # Few words share an input row within a step, so their steps may be larger.
                np.subtract.at(network, given.reshape(-1), (8 * back[:, None] * scales).reshape(-1, VECTOR))
                network[0] = 0
                seen += len(own)
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ROWS)), pa.array(np.full(ROWS, seen)), pa.array((network.astype(np.float64) * seen).tolist(), pa.list_(pa.float64()))],
                                         names=["row", "seen", "weights"])


def _score_rows(batches: Iterator[pa.RecordBatch], network: np.ndarray, classes: np.ndarray, share: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, counts = [np.zeros(0)], [np.zeros(0, np.int64)]
        for _, bounds, words, _ in hashed_words(batch.column(1)):
            slots = _slots(words)
            logs = share[slots].astype(np.float64)
            around = _inputs(words, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
            for begin in range(0, len(words), 8192):
                part = slice(begin, begin + 8192)
                own = _predict(network, around[part])[1]
                logs[part] += own[np.arange(len(own)), classes[slots[part]]]
            total = np.concatenate(([0], np.cumsum(logs)))
            scores.append(total[bounds[1:]] - total[bounds[:-1]])
            counts.append(np.diff(bounds))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(counts)), pa.array(np.concatenate(scores))], names=["id", "n_words", "log_likelihood"])


def score_texts(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on all ``texts`` and score each: ``id_col``, ``n_words``,
    ``log_likelihood`` (sum over its words) and ``mean_log_likelihood``.

    Null and wordless texts have a sum of 0 and no mean.  Repeated rows count
    as often as they stand there.  Other columns are ignored."""
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table = rows.select("text").mapInArrow(_count_rows, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(1 << SLOT_BITS, 0.5)
    counts[table.column("slot").to_numpy()] += table.column("n").to_numpy()
    # The most frequent words are classes of their own, the others share the rest.
    order = np.argsort(-counts, kind="stable")
    classes = np.arange(len(counts)) % (CLASSES // 2) + CLASSES // 2
    classes[order[:CLASSES // 2]] = np.arange(CLASSES // 2)
    of_class = np.bincount(classes, counts, CLASSES)
    share = np.log(counts / of_class[classes]).astype(np.float32)
    network = np.random.default_rng(1).normal(0, 0.1, (ROWS, VECTOR)).astype(np.float32)
    network[0], network[INPUTS:OUTPUT_AT] = 0, 1
    network[BIAS_AT:] = np.log(of_class / of_class.sum()).reshape(-1, VECTOR)
    for turn in range(ROUNDS):
        own = rows.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == turn).select("text")
        trained = own.mapInArrow(partial(_train_rows, network=network, classes=classes), "row long, seen long, weights array<double>")
        mean = trained.groupBy("row").agg(F.array(*(F.sum(F.col("weights")[k]) / F.sum("seen") for k in range(VECTOR))).alias("weights")).toArrow()
        if len(mean):
            network = network.copy()
            network[mean.column("row").to_numpy()] = np.array(mean.column("weights").to_pylist(), np.float32)
    return (rows.mapInArrow(partial(_score_rows, network=network, classes=classes, share=share), f"id {rows.schema['id'].dataType.simpleString()}, n_words long, log_likelihood double")
            .select(F.col("id").alias(id_col), "n_words", "log_likelihood", (F.col("log_likelihood") / F.nullif("n_words", F.lit(0))).alias("mean_log_likelihood")))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Masked language model scores of all documents."""
    return score_texts(read_table(spark, folder, "documents"))
