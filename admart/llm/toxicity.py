"""Score texts for toxicity with a convolutional network over hashed words.

Every word has a small vector, found by its hash.  Filters over one, two and
three words run over the whole text; the strongest answer of each filter goes
into a logistic output.  Labels often rest on single words, which the strongest
answer keeps in a text of any length.  The network is trained in numpy on a
bounded sample of labelled texts; scoring is spread over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.llm.common import read_table
from admart.llm.words import hashed_words

BUCKETS, VECTOR, FILTERS, WIDTHS = 1 << 15, 8, 8, (1, 2, 3)
PADS = max(WIDTHS)
FEATURES = FILTERS * len(WIDTHS)


@dataclass
class ToxicityModel:
    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def tables(self) -> np.ndarray:
        """What each word adds to each filter, at each place under it."""
        return np.concatenate([self.vectors @ w for own in self.filters for w in own], axis=1)


def _laid_out(buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end with empty words (bucket 0) between them, and their starts."""
    size = np.diff(bounds)
    starts = bounds[:-1] + PADS * np.arange(len(size))
    flat = np.zeros(len(buckets) + PADS * len(size), np.int64)
    flat[np.arange(len(buckets)) + np.repeat(PADS * np.arange(len(size)), size)] = buckets
    return flat, starts


def _answers(tables: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """The answer of every filter at every place of the laid out texts."""
    parts = tables[flat]
    out = np.zeros((len(flat), FEATURES), np.float32)
    column = 0
    for k, width in enumerate(WIDTHS):
        own = out[:, k * FILTERS:(k + 1) * FILTERS]
        for step in range(width):
            own[:len(flat) - step] += parts[step:, column:column + FILTERS]
            column += FILTERS
    return out


def _strongest(answers: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    edges = np.stack((starts, starts + sizes + 1), axis=1).reshape(-1)
    return np.maximum.reduceat(answers, edges, axis=0)[::2] if len(starts) else np.zeros((0, FEATURES), np.float32)


def _score(model: ToxicityModel, tables: np.ndarray, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    flat, starts = _laid_out(buckets, bounds)
    top = np.maximum(_strongest(_answers(tables, flat), starts, np.diff(bounds)) + model.bias, 0)
    return 1 / (1 + np.exp(-np.clip(top @ model.output[:-1] + model.output[-1], -30, 30).astype(np.float64)))


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 4, batch: int = 128, rate: float = 0.02,
          min_texts: int = 5, seed: int = 1) -> ToxicityModel:
    """Fit the network to texts given as word buckets, by Adam steps.

    Words in fewer than ``min_texts`` texts keep a zero vector, as they would
    only let the network learn texts by heart.  A word's first number starts as
    its log odds of standing in a toxic text."""
    rng = np.random.default_rng(seed)
    seen = np.zeros((2, BUCKETS))
    for own, label in zip(texts, labels):
        seen[int(label), np.unique(own)] += 1
    usable = seen.sum(axis=0) >= min_texts
    usable[0] = False
    share = max(labels.mean(), 1e-3) if len(labels) else 1e-3
    odds = np.log((seen[1] + 4 * share) / (seen[0] + 4 * (1 - share)) * (1 - share) / share)
    vectors = rng.normal(0, 0.1, (BUCKETS, VECTOR)).astype(np.float32)
    vectors[:, 0] = np.clip(odds, -3, 3)
    vectors *= usable[:, None]
    filters = [rng.normal(0, 0.1, (width, VECTOR, FILTERS)).astype(np.float32) for width in WIDTHS]
    for own in filters:
        own[:, 0, :] += 0.5 / len(own)
    model = ToxicityModel(vectors, filters, np.full(FEATURES, -0.5, np.float32), np.append(np.full(FEATURES, 0.1), np.log(share / (1 - share))).astype(np.float32))
    weights = [model.vectors, *model.filters, model.bias, model.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch):
            rows = order[begin:begin + batch]
            bounds = np.concatenate(([0], np.cumsum([len(texts[r]) for r in rows])))
            flat, starts = _laid_out(np.concatenate([texts[r] for r in rows]), bounds)
            answers = _answers(model.tables(), flat)
            place = np.stack([start + answers[start:start + size + 1].argmax(axis=0) for start, size in zip(starts, np.diff(bounds))])
            top = np.maximum(answers[place, np.arange(FEATURES)] + model.bias, 0)
            wrong = (1 / (1 + np.exp(-(top @ model.output[:-1] + model.output[-1]))) - labels[rows]) / len(rows)
            back = wrong[:, None] * model.output[:-1] * (top > 0)
            slopes = [np.zeros_like(w) for w in weights]
            for k, width in enumerate(WIDTHS):
                own, at = back[:, k * FILTERS:(k + 1) * FILTERS], place[:, k * FILTERS:(k + 1) * FILTERS]
                for offset in range(width):
                    word = flat[np.minimum(at + offset, len(flat) - 1)]
                    slopes[1 + k][offset] = np.einsum("df,dfv->vf", own, model.vectors[word])
                    np.add.at(slopes[0], word, own[:, :, None] * model.filters[k][offset].T[None])
            slopes[-2] = back.sum(axis=0)
            slopes[-1] = np.append(wrong @ top, wrong.sum())
            slopes[0] *= usable[:, None]
            step += 1
            for w, slope, (mean, square) in zip(weights, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= (rate / 4 if w is model.vectors else rate) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return model


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score from which on flagging gives the best F1."""
    order = np.argsort(-scores)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(len(order)) + 1 + labels.sum())
    return float(np.clip(scores[order][int(f1.argmax())], 0.05, 0.95))


def _hashed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [_bucket(words[a:b]).astype(np.uint16).tobytes()
               for _, bounds, words, _ in hashed_words(batch.column("text")) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), *batch.columns[1:]], names=["words", *batch.schema.names[1:]])


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", lang_col: str = "lang",
                 max_rows: int = 40_000, min_toxic: int = 40) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled texts, picked by the hash of the
    text, a quarter of which only calibrate the thresholds.

    Each language with ``min_toxic`` toxic calibration texts gets the threshold
    with the best F1; the others share one.  Unlabelled rows are ignored;
    without any label every text scores low."""
    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic"), F.col(lang_col).alias("lang")).where("toxic IS NOT NULL")
    # Words are hashed before rows are picked, so that no text is shuffled.
    sample = (rows.withColumn("order", F.xxhash64("text"))
              .mapInArrow(_hashed_rows, "words binary, toxic int, lang string, order long")
              .orderBy("order", "toxic", "lang").limit(max_rows).toArrow())
    texts = [np.frombuffer(x.as_buffer(), np.uint16).astype(np.int64) for x in sample.column("words")]
    labels, langs = np.array(sample.column("toxic").to_pylist(), np.float64), np.array(sample.column("lang").to_pylist(), object)
    held = np.arange(len(texts)) % 4 == 3
    model = train([t for t, h in zip(texts, held) if not h], labels[~held])
    if labels[held].sum():
        tables = model.tables()
        scores = np.array([_score(model, tables, t, np.array([0, len(t)]))[0] for t, h in zip(texts, held) if h])
        model.threshold = _best_threshold(scores, labels[held])
        for lang in {x for x in langs[held] if x is not None}:
            own = langs[held] == lang
            if labels[held][own].sum() >= min_toxic:
                model.thresholds[lang] = _best_threshold(scores[own], labels[held][own])
    return model


def _scored_rows(batches: Iterator[pa.RecordBatch], model: ToxicityModel, at: int) -> Iterator[pa.RecordBatch]:
    tables = model.tables()
    for batch in batches:
        scores = [_score(model, tables, _bucket(words), bounds) for _, bounds, words, _ in hashed_words(batch.column(at))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                         names=[*batch.schema.names, "toxicity"])


def score_toxicity(texts: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """Add ``toxicity`` (0 to 1, from the words of the whole text alone) and
    ``is_toxic`` (whether it reaches the threshold of the row's language).

    All rows and columns stay; columns of these names are replaced.  Null and
    wordless texts get the score of a text without known words."""
    texts = texts.drop("toxicity", "is_toxic")
    scored = texts.mapInArrow(partial(_scored_rows, model=model, at=texts.columns.index(text_col)),
                              T.StructType([*texts.schema.fields, T.StructField("toxicity", T.DoubleType())]))
    threshold = F.lit(model.threshold)
    for lang, value in model.thresholds.items() if lang_col else ():
        threshold = F.when(F.col(lang_col) == lang, value).otherwise(threshold)
    return scored.withColumn("is_toxic", F.col("toxicity") >= threshold)


def labelled_documents(spark: SparkSession, folder: str, max_labels: int = 40_000) -> DataFrame:
    """The documents with a toxicity label that training may see: those whose
    id has a checksum outside one of four classes.

    At most ``max_labels`` labels are used, picked by the hash of the id.  They
    are sent to the documents, as few ids are smaller than the texts."""
    labels = (read_table(spark, folder, "labels").select("doc_id", "toxic").where("toxic IS NOT NULL").where(~held_out("doc_id"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labels))
    return read_table(spark, folder, "documents").select("doc_id", "text", "lang").join(F.broadcast(labels), "doc_id")


def held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def score_documents(spark: SparkSession, folder: str, flag_from: float = 0.3) -> DataFrame:
    """Toxicity of all documents by a model trained on the labelled ones."""
    model = fit_toxicity(labelled_documents(spark, folder))
    scored = score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), model, lang_col=None)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= flag_from).cast("int").alias("predicted"))
