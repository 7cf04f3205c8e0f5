"""Find benchmark items in documents, also with some words changed.

The distance of an item and a stretch of text is their word edit distance.  It
is searched with the random walk of Chakraborty, Goldenberg and Koucky (CGK):
two sequences walk over their words, each word deciding by a random bit whether
to step on or to be read again, so that few edits become few differing places.
Some places of the walk, sampled at random, make a key; where an item and a
stretch of its length share a key under one of the repeated walks, the item is
compared exactly with every place in and around the stretch, as inserted and
dropped words make a place longer or shorter than the item.

Walks start only where a leak can be.  A place with at most d edits keeps all but
2 d of the item's word pairs, also where it is cut to the item's length: a word
inserted costs one pair, and one more at the cut.  So stretches with fewer known
pairs are left out; that loses nothing.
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

WALKS, SAMPLED_PLACES = 32, 2
PAIR_BITS = 22
ITEMS_PER_PASS = 20_000
WAITING_STRETCHES = 50_000
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def _pair_slots(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * _NEXT + words[1:]) >> np.uint64(64 - PAIR_BITS)


def _walk_keys(windows: np.ndarray, lengths: np.ndarray, walk: int) -> np.ndarray:
    """A key for each row of ``windows`` (as many words as ``lengths`` says,
    then zeros): the words read at the sampled places of one random walk."""
    rng = np.random.default_rng(walk)
    places = (rng.random(SAMPLED_PLACES) * 2 * lengths[:, None]).astype(np.int64)
    flips = mix(rng.integers(1, 2**63, 2 * windows.shape[1], dtype=np.uint64)) | np.uint64(1)
    at, rows, key = np.zeros(len(windows), np.int64), np.arange(len(windows)), mix(lengths.astype(np.uint64))
    for place in range(int(places.max(initial=-1)) + 1):
        word = windows[rows, at]
        for sampled in places.T:
            chosen = np.flatnonzero(sampled == place)
            key[chosen] = mix(key[chosen] + word[chosen] + np.uint64(place + 1))
        at += ((word * flips[place]) >> np.uint64(63)).astype(np.int64)
        np.minimum(at, lengths, out=at)
    return key


def _edit_costs(left: np.ndarray, right: np.ndarray, first: np.ndarray, cost: int) -> np.ndarray:
    """Lowest cost of turning each row of ``left`` into a part of the same row of
    ``right``, by the part's end; ``first`` is what its start costs."""
    cost = np.int32(cost)
    steps = np.arange(right.shape[1] + 1, dtype=np.int32) * cost
    row = np.broadcast_to(first.astype(np.int32), (len(left), len(steps))).copy()
    for i in range(left.shape[1]):
        new = row + cost
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (left[:, i:i + 1] != right) * cost)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row


def word_edits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Word edit distance of each row of ``left`` and the same row of ``right``."""
    return _edit_costs(left, right, np.arange(right.shape[1] + 1), 1)[:, -1]


def closest_places(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edits and start of the place in each row of ``texts`` that is closest to
    the same row of ``items``; the first start of equally close ones."""
    # An edit costs more than any start, so the lowest cost holds both.
    size = texts.shape[1] + 1
    return np.divmod(_edit_costs(items, texts, np.arange(size), size).min(axis=1), size)


class LeakFinder:
    """Search structure over a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, min_words: int) -> None:
        self.max_edits = max_edits
        # Which word pairs occur in items, and in items of which lengths.
        self.known, self.known_lengths = np.zeros(1 << PAIR_BITS, bool), np.zeros(1 << PAIR_BITS, np.uint64)
        self.ids, own_words = [], []
        for first, bounds, words, _ in hashed_words(pa.array([text for _, text in items], pa.string())):
            for k in range(len(bounds) - 1):
                own = words[bounds[k]:bounds[k + 1]]
                if len(own) >= min_words:
                    self.known[_pair_slots(own)] = True
                    self.known_lengths[_pair_slots(own)] |= np.uint64(1 << len(own) % 64)
                    self.ids.append(items[first + k][0])
                    own_words.append(own)
        self.lengths = np.array([len(own) for own in own_words], np.int64)
        # One word more than the longest item: a finished walk rests there.
        self.width = int(self.lengths.max(initial=0)) + 1
        # Words before and after a stretch that a place may take in.
        self.margin = int(self.lengths.max(initial=0) * max_edits)
        self.items = np.zeros((len(own_words), self.width), np.uint64)
        for row, own in zip(self.items, own_words):
            row[:len(own)] = own
        self.keys = []
        for walk in range(WALKS):
            keys = _walk_keys(self.items, self.lengths, walk)
            order = np.argsort(keys)
            self.keys.append((keys[order], order))

    def stretches(self, words: np.ndarray, doc_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of all stretches of texts laid end to end that
        hold enough word pairs of items of their length.  The last ones of a
        text may reach beyond its end."""
        starts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        slots = _pair_slots(words)
        hits = np.flatnonzero(self.known[slots] & (doc_of[:-1] == doc_of[1:]))
        of_lengths = self.known_lengths[slots[hits]]
        for length in np.unique(self.lengths).tolist() if len(hits) else ():
            own = hits[(of_lengths >> np.uint64(length % 64)) & np.uint64(1) == 1]
            pairs = max(length - 1 - 2 * int(length * self.max_edits), 1)
            # From each run of as many pairs as needed, all stretches around it.
            first, last = own[:max(len(own) - pairs + 1, 0)], own[pairs - 1:]
            within = doc_of[first] == doc_of[last]
            first, last = first[within], last[within]
            low = np.maximum(last - length + 2, np.searchsorted(doc_of, doc_of[first]))
            count = np.maximum(first - low + 1, 0)
            found = np.unique(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))
            starts.append(found)
            lengths.append(np.full(len(found), length))
        return np.concatenate(starts), np.concatenate(lengths)

    def match(self, around: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, item, edits, start) of the places close to an item; ``around``
        holds stretches with ``margin`` words on either side, and starts count
        from the stretch's."""
        windows = around[:, self.margin:self.margin + self.width].copy()
        windows[np.arange(self.width) >= lengths[:, None]] = 0
        pairs = []
        for walk, (keys, order) in enumerate(self.keys):
            found = _walk_keys(windows, lengths, walk)
            low, high = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
            count = high - low
            item = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            pairs.append(np.repeat(np.arange(len(windows)), count) * len(self.ids) + item)
        row, item = np.divmod(np.unique(np.concatenate(pairs)), max(len(self.ids), 1))
        same = lengths[row] == self.lengths[item]
        row, item = row[same], item[same]
        edits, starts = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        for length in np.unique(lengths[row]).tolist():
            own, margin = np.flatnonzero(lengths[row] == length), int(length * self.max_edits)
            reach = slice(self.margin - margin, self.margin + length + margin)
            for part in np.array_split(own, len(own) // 5_000 + 1):
                edits[part], starts[part] = closest_places(self.items[item[part], :length], around[row[part], reach])
            starts[own] -= margin
        close = edits <= (lengths[row] * self.max_edits).astype(np.int64)
        return row[close], item[close], edits[close], starts[close]


def _leak_rows(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]], max_edits: float, min_words: int) -> Iterator[pa.RecordBatch]:
    finder = LeakFinder(items, max_edits, min_words)
    for batch in batches:
        best: dict[tuple[int, int], tuple[int, int]] = {}
        waiting: list[tuple[np.ndarray, ...]] = []

        def compare() -> None:
            docs, starts, lengths, around = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            for row, item, edits, start in zip(*(x.tolist() for x in finder.match(around, lengths))):
                key, found = (int(docs[row]), item), (edits, max(int(starts[row]) + start, 0))
                best[key] = min(found, best.get(key, found))

        for first, bounds, words, _ in hashed_words(batch.column(1)):
            doc_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            starts, lengths = finder.stretches(words, doc_of)
            reach = np.arange(-finder.margin, finder.width + finder.margin)
            for part in np.array_split(np.arange(len(starts)), len(starts) // WAITING_STRETCHES + 1):
                own, size = starts[part], lengths[part]
                at, doc = own[:, None] + reach, doc_of[own]
                inside = (at >= bounds[doc][:, None]) & (at < bounds[doc + 1][:, None])
                waiting.append((first + doc, own - bounds[doc], size, np.where(inside, words[np.where(inside, at, 0)], np.uint64(0))))
                if sum(len(x[0]) for x in waiting) >= WAITING_STRETCHES:
                    compare()
        if waiting:
            compare()
        rows = pa.array([doc for doc, _ in best], pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(rows), pa.array([finder.ids[item] for _, item in best], pa.int64()),
            pa.array([edits for edits, _ in best.values()], pa.int32()), pa.array([start for _, start in best.values()], pa.int64())],
            names=["id", "item_id", "edits", "start_word"])


def find_benchmark_leaks(texts: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.2, min_words: int = 8) -> DataFrame:
    """List the benchmark items that texts contain: ``id_col``, ``item_id``,
    ``edits`` and ``start_word`` of the closest place.

    A place counts if its words are the item's but for ``max_edits`` edits a
    word; case and white space do not count.  Items of fewer than ``min_words``
    words are common phrases and are not searched.  Null texts hold nothing;
    repeated texts and items give rows of their own.  The items go to all tasks
    in blocks of 20,000, with one pass over the texts for each.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found, block = None, []
    schema = "id long, item_id long, edits int, start_word long"

    def search(block: list[tuple[int, str]]) -> DataFrame:
        return rows.mapInArrow(partial(_leak_rows, items=block, max_edits=max_edits, min_words=min_words), schema)

    for item in items.toLocalIterator():
        block.append((item.item, item.text))
        if len(block) == ITEMS_PER_PASS:
            found, block = search(block) if found is None else found.union(search(block)), []
    if block or found is None:
        found = search(block) if found is None else found.union(search(block))
    return found.withColumnRenamed("id", id_col)


def list_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that contain benchmark items, with the items."""
    return find_benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
