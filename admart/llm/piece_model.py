"""Rebuild a SentencePiece model as a pipeline of the tokenizers library.

The model file is a protocol buffer; the few fields needed are read directly.
Unigram models keep their scores, BPE models get their merges back from the
order of the pieces.  Normaliser, dummy prefix, white space marker and byte
fallback follow the model's own settings.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

MARK = "▁"
# Field numbers and enumerated values of the public SentencePiece format.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
TRAINER_MODEL_TYPE, TRAINER_BYTE_FALLBACK = 3, 35
CHARS_MAP, DUMMY_PREFIX, REMOVE_EXTRA_SPACES = 2, 3, 4
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]]
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    chars_map: bytes = b""
    dummy_prefix: bool = True
    remove_extra_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield number, data[at:at + size]
            at += size


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel([])
    for number, value in _fields(data):
        if number == PIECES:
            own = dict(_fields(value))
            model.pieces.append((own[PIECE_TEXT].decode(), struct.unpack("<f", own.get(PIECE_SCORE, bytes(4)))[0],
                                 own.get(PIECE_TYPE, NORMAL)))
        elif number == TRAINER:
            own = dict(_fields(value))
            model.model_type = own.get(TRAINER_MODEL_TYPE, UNIGRAM)
            model.byte_fallback = bool(own.get(TRAINER_BYTE_FALLBACK, 0))
        elif number == NORMALIZER:
            own = dict(_fields(value))
            model.chars_map = own.get(CHARS_MAP, b"")
            model.dummy_prefix = bool(own.get(DUMMY_PREFIX, 1))
            model.remove_extra_spaces = bool(own.get(REMOVE_EXTRA_SPACES, 1))
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """All splits of a piece into two pieces, best resulting piece first."""
    ids = {text: i for i, (text, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
    found = []
    for text, i in ids.items():
        splits = [(ids[text[:k]], ids[text[k:]]) for k in range(1, len(text)) if text[:k] in ids and text[k:] in ids]
        found += [(-model.pieces[i][1], i, pair) for pair in sorted(splits)]
    return [(model.pieces[a][0], model.pieces[b][0]) for _, _, (a, b) in sorted(found)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    unknown = next(i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN)
    if model.model_type == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
    elif model.model_type == BPE:
        core = models.BPE({text: i for i, (text, _, _) in enumerate(model.pieces)}, _merges(model),
                          unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"SentencePiece model type {model.model_type} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.chars_map)] if model.chars_map else []
    if model.remove_extra_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(" ")] if model.dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.add_tokens([AddedToken(text, normalized=False) for text, _, kind in model.pieces if kind == USER_DEFINED])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    return tokenizer
