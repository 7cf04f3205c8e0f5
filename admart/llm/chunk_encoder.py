"""Encode many texts with the tokenizers library, each distinct word once.

Both byte-level and SentencePiece-style tokenizers start a new piece at a
single space between two other characters, so a text's ids are those of its
parts cut at such spaces.  The parts repeat a lot; their ids are remembered.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Several tasks share a machine, so each uses few threads of the library.
os.environ.setdefault("RAYON_NUM_THREADS", "2")

_JOINED_WORDS = 512


class _Codes(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = code = len(self)
        return code


class ChunkEncoder:
    """``space_mark`` is the character that stands for a space in the
    vocabulary.  With ``opening_space``, a space is put before each text that
    is not empty.  The memory is emptied when it holds ``max_parts`` parts."""

    def __init__(self, tokenizer: Tokenizer, space_mark: str, opening_space: bool = False, max_parts: int = 1_000_000) -> None:
        self.tokenizer, self.opening_space, self.max_parts = tokenizer, opening_space, max_parts
        self.space = re.compile(rf"[\s{space_mark}]")
        self.cut = re.compile(rf"(?<=[^\s{space_mark}]) (?=[^\s{space_mark}])")
        vocabulary = tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for text, i in vocabulary.items() if text.startswith(space_mark)]] = True
        self.forget()

    def forget(self) -> None:
        self.codes = _Codes()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        # Whether a part is empty or has white space at its start or end.
        self.loose = np.zeros((0, 2), bool)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encode the new parts, most of them many at a time: the tokens that
        open with a space tell where each part begins."""
        new, self.codes.new = self.codes.new, []
        plain = [part != "" and not self.space.search(part) for part in new]
        loose = np.zeros((len(new), 2), bool)
        for k, part in enumerate(new):
            if not plain[k]:
                loose[k] = [not part or bool(self.space.match(end)) for end in (part[:1], part[-1:])]
        self.loose = np.concatenate((self.loose, loose))
        words = [part for part, is_plain in zip(new, plain) if is_plain]
        joined = self._encode([" " + " ".join(words[i:i + _JOINED_WORDS]) for i in range(0, len(words), _JOINED_WORDS)])
        flat = np.concatenate(joined) if joined else np.zeros(0, np.uint32)
        begins = np.flatnonzero(self.opens[flat])
        if len(begins) != len(words):
            raise ValueError("this tokenizer does not start a token at every single space")
        rest = self._encode([" " + part for part, is_plain in zip(new, plain) if not is_plain])
        sizes = np.zeros(len(new), np.int64)
        is_plain = np.array(plain, bool)
        sizes[is_plain] = np.diff(np.append(begins, len(flat)))
        sizes[~is_plain] = [len(ids) for ids in rest]
        own = np.zeros(int(sizes.sum()), np.uint32)
        from_joined = np.repeat(is_plain, sizes)
        own[from_joined] = flat
        if rest:
            own[~from_joined] = np.concatenate(rest)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        self.ids = np.concatenate((self.ids, own))

    def _codes_of(self, parts: list[str]) -> np.ndarray:
        codes = np.fromiter(map(self.codes.__getitem__, parts), np.int64, len(parts))
        if self.codes.new:
            self._learn()
        return codes

    def _ids_of(self, codes: np.ndarray) -> np.ndarray:
        begin, size = self.starts[codes], self.starts[codes + 1] - self.starts[codes]
        return self.ids[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if len(self.codes) > self.max_parts:
            self.forget()
        split = pc.split_pattern(texts, " ")
        distinct = split.values.dictionary_encode()
        codes = self._codes_of(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        bounds = split.offsets.to_numpy()
        # Texts with a space next to other white space are cut with more care.
        unsafe = np.append(self.loose[codes[:-1], 1] | self.loose[codes[1:], 0], False)
        unsafe[bounds[1:] - 1] = self.opening_space & self.loose[codes[bounds[:-1]], 0]
        careful = np.add.reduceat(unsafe, bounds[:-1], dtype=np.int64) > 0 if len(texts) else np.zeros(0, bool)
        firsts = [""] * len(texts) if self.opening_space else split.values.take(bounds[:-1]).to_pylist()
        skipped = 0 if self.opening_space else 1
        rests = [codes[begin + skipped:end] for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        recut, parts = [], []
        for row in np.flatnonzero(careful).tolist():
            text = texts[row].as_py()
            firsts[row], *own = self.cut.split(" " + text if self.opening_space and text else text)
            recut.append((row, len(parts), len(parts) + len(own)))
            parts += own
        # New parts are learnt all at once, as learning copies what is known.
        recoded = self._codes_of(parts)
        for row, begin, end in recut:
            rests[row] = recoded[begin:end]
        pieces = [np.concatenate((first, self._ids_of(rest))) for first, rest in zip(self._encode(firsts), rests)]
        return np.concatenate([np.zeros(0, np.uint32), *pieces]), np.array([len(own) for own in pieces], np.int64)
