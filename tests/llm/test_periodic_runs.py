"""Periodic runs against a search that tries every stretch."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from admart.llm.periodic_runs import Grammar, digest_periodic_runs, find_periodic_runs, find_runs


def plain_runs(words):
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


pieces = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=7), st.integers(1, 9)).map(lambda p: p[0] * p[1])
texts = st.lists(pieces, max_size=6).map(lambda p: sum(p, []))


@settings(max_examples=300, deadline=None)
@given(st.lists(texts, min_size=1, max_size=5))
def test_runs_equal_plain_search(docs):
    bounds = np.cumsum([0, *map(len, docs)])
    got = list(zip(*(x.tolist() for x in find_runs(np.array(sum(docs, []), np.uint64), bounds))))
    assert got == [(k, *run) for k, doc in enumerate(docs) for run in plain_runs(doc)]


@settings(max_examples=200, deadline=None)
@given(texts, st.data())
def test_grammar_extensions(words, data):
    row = np.array([-1, *words, -2])
    left = data.draw(st.integers(1, len(row) - 1))
    right = data.draw(st.integers(left, len(row) - 1))
    if left == right:
        return
    ahead = next(k for k in range(len(row)) if right + k == len(row) or row[left + k] != row[right + k] or right + k == len(row) - 1)
    back = next(k for k in range(len(row)) if left - k == 0 or row[left - k - 1] != row[right - k - 1])
    grammar, places = Grammar(row, 12), (np.array([left]), np.array([right]))
    assert (grammar.extend(*places)[0], grammar.extend(*places, backwards=True)[0]) == (ahead, back)


def test_rows_and_digests(spark):
    rows = [(1, "a b " * 5 + "c", "x"), (2, None, "x"), (3, "", "x"), (3, " \n", "x"), (None, "é A a\ta a\n a a\x0ba", "x"), (5, "one two three", None),
            (6, "w " * 30_000, "x"), (7, " ".join(f"p{i % 700}" for i in range(9_000)), "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = find_periodic_runs(table)
    assert {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed if len(r.collapsed) < 99 else "") for r in found.collect()} == {
        (1, 11, ((0, 10, 2),), "a b c"), (2, 0, (), ""), (3, 0, (), ""), (None, 8, ((2, 6, 1),), "é A a"), (5, 3, (), "one two three"),
        (6, 30_000, ((0, 30_000, 1),), "w"), (7, 9_000, ((0, 9_000, 700),), "")}
    digest = {r.doc_id: tuple(r)[1:] for r in digest_periodic_runs(found).where("doc_id <> 3").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digest[1] == (1, 0, 10, 2, 5000, sha("0,10,2\n"), sha("a b c"))
    assert digest[2] == (0, None, None, None, None, sha(""), sha(""))
    assert find_periodic_runs(table.limit(0)).count() == 0
