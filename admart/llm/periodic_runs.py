"""Find periodic runs of words: stretches that repeat the same few words.

1. In a run of period q and at least 4 q words, three words on a grid of step q
   begin the same three words.  Such places, for all q, are the candidates; there
   are n / q grid words for each q, so about n log n comparisons for n words.
2. How far a candidate's period reaches is the longest common extension of two
   places q apart, forwards and backwards.  It is read off a run-length grammar,
   built by recompression: equal neighbours are merged to one symbol (a block),
   then pairs whose first symbol is of one half of the alphabet and whose second
   is of the other, again and again.  Equal stretches are compressed equally but
   for a symbol at either end of each level, so an extension takes one comparison
   a level on the way up and one on the way down.
3. Of equal stretches the smallest period is kept.

Texts are searched many at a time, laid end to end with a symbol of its own
between each two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.llm.words import hashed_words, mix

SEED_WORDS = 3
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Grammar:
    """A run-length grammar of a sequence, by level from the sequence itself.

    ``symbols[k]`` is the k-th level, ``starts[k]`` where each symbol of level
    k + 1 begins in level k (and the end), and ``above[k]`` how many of these
    symbols begin before each place of level k.  Even levels are compressed by
    blocks, odd ones by pairs."""

    def __init__(self, symbols: np.ndarray, levels: int) -> None:
        self.symbols = [np.unique(symbols, return_inverse=True)[1]]
        self.starts: list[np.ndarray] = []
        self.above: list[np.ndarray] = []
        for level in range(levels):
            own = self.symbols[-1]
            if level % 2 == 0:
                joined = own[1:] == own[:-1]
            else:
                first = mix(own.astype(np.uint64) + np.uint64(level)) >> np.uint64(63) == 0
                joined = first[:-1] & ~first[1:]
            begins = np.concatenate(([True], ~joined))
            starts = np.append(np.flatnonzero(begins), len(own))
            size = np.diff(starts)
            # A block is its symbol and length; a pair has both symbols.
            second = size if level % 2 == 0 else np.where(size > 1, own[starts[1:] - 1] + 1, 0)
            self.starts.append(starts)
            self.above.append(np.concatenate(([0], np.cumsum(begins))))
            self.symbols.append(np.unique(own[starts[:-1]] * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1])

    def extend(self, left: np.ndarray, right: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many symbols after (before) the places ``left`` are the same as
        after (before) ``right``; left < right, and the sequence must not end
        (begin) with an extension."""
        side, sign = (1, -1) if backwards else (0, 1)
        left, right, begun = left.copy(), right.copy(), left
        # The level at which each extension met its first difference.
        stopped = np.full(len(left), len(self.starts))
        rising = np.arange(len(left))

        def blocks(level: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Symbols left in the blocks or pairs that ``rows`` stand in."""
            ends = []
            for place in (left[rows], right[rows]):
                own = self.above[level][place - side + 1] - 1
                ends.append(place - self.starts[level][own] if backwards else self.starts[level][own + 1] - place)
            return ends[0], ends[1]

        for level in range(len(self.starts)):
            symbols, starts, above = self.symbols[level], self.starts[level], self.above[level]
            inside = (starts[above[left[rising]]] != left[rising]) | (starts[above[right[rising]]] != right[rising])
            rows = rising[inside]
            same = symbols[left[rows] - side] == symbols[right[rows] - side]
            ahead, other = blocks(level, rows)
            # Equal symbols are left behind up to where both begin a new one.
            step = np.where(same, np.minimum(ahead, other), 0)
            left[rows] += sign * step
            right[rows] += sign * step
            differ = rows[~same | (level % 2 == 0) & (ahead != other)]
            stopped[differ] = level
            rising = rising[stopped[rising] == len(self.starts)]
            left[rising], right[rising] = above[left[rising]], above[right[rising]]
        for level in range(len(self.starts), -1, -1):
            if level < len(self.starts):
                above_it = np.flatnonzero(stopped > level)
                left[above_it], right[above_it] = self.starts[level][left[above_it]], self.starts[level][right[above_it]]
            rows, symbols = np.flatnonzero(stopped >= level), self.symbols[level]
            while len(rows):
                rows = rows[symbols[left[rows] - side] == symbols[right[rows] - side]]
                if level < len(self.starts) and level % 2 == 0:
                    ahead, other = blocks(level, rows)
                    step = np.minimum(ahead, other)
                else:
                    step = np.ones(len(rows), np.int64)
                left[rows] += sign * step
                right[rows] += sign * step
        return np.abs(left - begun)


def _grid_places(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where a run may be: three grid words in a row begin the
    same words.  No text has more than ``longest`` words."""
    seeds = np.zeros(max(len(symbols) - SEED_WORDS + 1, 0), np.uint64)
    for k in range(SEED_WORDS):
        seeds = mix(seeds + symbols[k:len(seeds) + k].astype(np.uint64))
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, longest // 4 + 1):
        grid = seeds[::period]
        same = grid[1:] == grid[:-1]
        if (found := np.flatnonzero(same[1:] & same[:-1])).size:
            places.append(found * period)
            periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate(periods)


def _laid_out(words: np.ndarray, bounds: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``docs`` end to end, each after a symbol of its own and one
    more at the end; and where each text begins."""
    sizes = np.diff(bounds)[docs]
    begins = np.cumsum(sizes + 1) - sizes
    out = np.full(int(sizes.sum()) + len(docs) + 1, -1, np.int64)
    own = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(begins, sizes) + own] = words[np.repeat(bounds[docs], sizes) + own]
    alone = np.flatnonzero(out < 0)
    out[alone] = words.max(initial=0) + 1 + np.arange(len(alone))
    return out, begins


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of texts laid end to end, the k-th from word ``bounds[k]`` on:
    (text, start, length, period), by text, start and period."""
    words = np.unique(words, return_inverse=True)[1]
    symbols, begins = _laid_out(words, bounds, np.arange(len(bounds) - 1))
    places, _ = _grid_places(symbols, int(np.diff(bounds).max(initial=0)))
    # Few texts have candidates; the grammar is built for these only.
    docs = np.unique(np.searchsorted(begins, places, "right") - 1)
    docs = docs[docs >= 0]
    none = np.zeros(0, np.int64)
    if not len(docs):
        return none, none, none, none
    symbols, begins = _laid_out(words, bounds, docs)
    longest = int(np.diff(bounds)[docs].max())
    places, periods = _grid_places(symbols, longest)
    grammar, found = Grammar(symbols, 3 * longest.bit_length()), []
    while len(places):
        # Places that follow each other on a grid are mostly of one run, so the
        # first of them is extended and those that it reaches are done.
        first = np.concatenate(([True], (periods[1:] != periods[:-1]) | (np.diff(places) != periods[1:])))
        place, period, series = places[first], periods[first], np.cumsum(first) - 1
        start = place - grammar.extend(place, place + period, backwards=True)
        end = place + period + grammar.extend(place, place + period)
        found.append((start, end, period))
        open_ = places >= (end - period)[series]
        places, periods = places[open_], periods[open_]
    start, end, period = (np.concatenate(x) for x in zip(*found)) if found else (none, none, none)
    kept = end - start >= np.maximum(6, 4 * period)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The smallest period of each stretch, then by start and period.
    smallest = np.concatenate(([True], (np.diff(start) != 0) | (np.diff(end) != 0)))[:len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    own = np.searchsorted(begins, start, "right") - 1
    return docs[own], start - begins[own], end - start, period


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for first, bounds, words, _ in hashed_words(batch.column(1), fold_case=False):
            doc, start, length, period = find_runs(words, bounds)
            own = batch.slice(first, len(bounds) - 1)
            # Bytes are split at the same white space as the words above.
            parts = [(text or b"").split() for text in texts.slice(first, len(own)).to_pylist()]
            for k in np.unique(doc).tolist():
                repeated = np.zeros(len(parts[k]) + 1, np.int64)
                of_text = doc == k
                np.add.at(repeated, start[of_text] + period[of_text], 1)
                np.add.at(repeated, start[of_text] + length[of_text], -1)
                parts[k] = [word for word, n in zip(parts[k], np.cumsum(repeated).tolist()) if not n]
            offsets = pa.array(np.searchsorted(doc, np.arange(len(own) + 1)).astype(np.int32))
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [own.column(0), pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(offsets, runs),
                 pa.array([b" ".join(words) for words in parts], pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])


def find_periodic_runs(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the periodic runs of every text and collapse each to one period.

    Returns one row per input row: ``id_col``, ``n_words``, ``runs`` (start,
    length and period in words, by start and period) and ``collapsed``, the text
    without the words that a run repeats, joined by single spaces.

    A run is a stretch whose smallest period is q, of 6 and of 4 q words or more,
    that no word next to it continues.  Words are taken apart at ASCII white space.
    Null, empty and wordless texts have no runs and collapse to
    an empty text; repeated rows and ids stay as they are; other columns are ignored.
    """
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(f"n_words long, runs {RUN_TYPE}, collapsed string").fields])
    return rows.mapInArrow(_run_rows, schema).withColumnRenamed("id", id_col)


def digest_periodic_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each text's number of runs, its longest run (the first of several, then
    the one of the smallest period), and digests of all runs and the rest."""
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    longest = F.get(F.array_sort(F.transform("runs", lambda run: F.struct((-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period")))), F.lit(0))
    length = -F.col("longest.shorter")
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.floor(1000 * length / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
