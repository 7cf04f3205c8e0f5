"""Shared passages against a search that compares all windows."""

from __future__ import annotations

import random
import re

from admart.llm.shared_passages import drop_shared_passages


def plain_result(rows, window):
    """(words, removed, kept) of each row; the rows' ids are distinct."""
    first, split = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    for i in sorted(split):
        for start in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][start:start + window]), (i, start))
    out = {}
    for i, words in split.items():
        gone = {k for start in range(len(words) - window + 1) if first[tuple(words[start:start + window])] != (i, start)
                for k in range(start, start + window)}
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def made_up_texts():
    """Texts of few different words, with passages that overlap in many ways."""
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "b", "A", "é", "the", "of"]) if rng.random() < 0.5 else f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(rng.randrange(5, 90))] for _ in range(25)]
    texts = []
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(0, 7)):
            passage = rng.choice(passages)
            begin = rng.randrange(len(passage))
            parts += passage[begin:begin + rng.randrange(5, 90)] if rng.random() < 0.6 else [word() for _ in range(rng.randrange(40))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += [texts[7]] * 40 + [None, "", " ", "x " * 5000, "x " * 19, " ".join(f"n{i % 2500}" for i in range(6000))]
    ids = rng.sample(range(-500, 5000), len(texts))
    return list(zip(ids, texts))


def test_equals_comparison_of_all_windows(spark):
    rows = made_up_texts()
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept string").repartition(5)
    for window in (20, 6):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_shared_passages(table, window_words=window).collect()}
        assert got == plain_result(rows, window)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, f"{text} {text}")]
    got = drop_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 30, 0), (0, 60, 30), (1, 30, 0), (1, 30, 0), (2, 30, 30)]
    assert drop_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
