"""Vectorised word hashing of whole texts for tasks that work on Arrow data.

Words are the runs of characters other than space and the control characters
9 to 13; A-Z count as a-z unless asked otherwise.  All separators are single bytes in UTF-8, so the
work is done on the bytes of the column, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multiplier of the polynomial hash; its powers are kept for reuse.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUE = _BYTE_VALUE[_LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        size = max(length, 1 << 20)
        for name, base in (("up", _BASE), ("down", np.uint64(pow(int(_BASE), -1, 1 << 64)))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:length], _powers["down"][:length]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start in them (one
    more entry than rows).  A null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_pieces(texts: pa.Array, piece_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The bytes of a string column, some whole rows (about ``piece_bytes``) at a
    time: (first row, bytes, row starts and the end)."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_places(part: np.ndarray, row_starts: np.ndarray, breaks: np.ndarray = _BREAK) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a piece begin and end; ``breaks`` says which bytes part them."""
    inside = ~breaks[part]
    edge = np.zeros(len(part) + 1, dtype=bool)
    edge[row_starts] = True
    before = np.concatenate(([False], inside[:-1])) if len(part) else inside
    after = np.concatenate((inside[1:], [False])) if len(part) else inside
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def hash_places(part: np.ndarray, begins: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    up, down = _power_tables(len(part) + 1)
    total = np.zeros(len(part) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[part] * up[:-1], out=total[1:])
    return mix((total[ends] - total[begins]) * down[begins])


def hashed_words(texts: pa.Array, piece_bytes: int = 1 << 20, fold_case: bool = True
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash all words of a string column, some rows at a time.

    Yields (first row, row starts, hashes, byte positions): ``hashes`` are the
    words of the rows in order, those of the k-th row of the piece from
    ``row_starts[k]`` to ``row_starts[k + 1]``; positions count within the
    piece.  A piece holds whole rows and about ``piece_bytes`` of text.
    """
    for row, part, starts in text_pieces(texts, piece_bytes):
        begins, ends = word_places(part, starts)
        yield row, np.searchsorted(begins, starts), hash_places(part, begins, ends, fold_case), begins


def span_hashes(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of word hashes, the same wherever its words stand."""
    up, down = _power_tables(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mix((total[ends] - total[begins]) * down[begins] + (ends - begins).astype(np.uint64))
