"""Benchmark leaks against plain edit distances, and toxicity on held-out texts."""

from __future__ import annotations

import random

import numpy as np

from admart.llm.benchmark_leaks import find_benchmark_leaks, word_edits
from admart.llm.toxicity import fit_toxicity, score_toxicity


def invented_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(count)]


def test_word_edits():
    left, right = np.array([[1, 2, 3, 4], [1, 2, 3, 4], [5, 6, 7, 8]]), np.array([[1, 2, 3, 4], [2, 3, 4, 9], [1, 2, 3, 4]])
    assert word_edits(left, right).tolist() == [0, 2, 4]


def test_leaks_with_edits_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(3)
    items = {i: invented_words(rng, 12 + 4 * i) for i in range(10)}
    docs, expected = [], set()
    for doc in range(200):
        words = invented_words(rng, 300)
        if doc % 2:
            item = doc % 10
            own = list(items[item])
            for _ in range(len(own) // 10):
                own[rng.randrange(len(own))] = "changed"
            words[100:100] = own
            expected.add((doc, item))
        docs.append((doc, " \n".join(words).upper() if doc % 3 else " ".join(words), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, " ".join(items[4] * 2000), "x")]
    expected.add((902, 4))
    benchmark = [(i, " ".join(words)) for i, words in items.items()] + [(50, None), (51, ""), (52, "a short item"), (53, " ".join(items[4]))]
    expected |= {(doc, 53) for doc, item in expected if item == 4}
    texts = spark.createDataFrame(docs, "doc_id long, text string, id string")
    asked = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_leaks(texts, asked).collect()}
    assert found <= expected and len(found) >= 0.97 * len(expected)
    assert find_benchmark_leaks(texts, asked.limit(0)).count() == find_benchmark_leaks(texts.limit(0), asked).count() == 0


def test_leaks_with_inserted_and_dropped_words_are_found(spark):
    # Items and changes are made up for the test; every second text is a changed item alone.
    rng = random.Random(8)
    items = {i: invented_words(rng, 38) for i in range(80)}
    docs = []
    for item, words in items.items():
        own = list(words)
        for _ in range(6):
            if item % 4 < 2:
                del own[rng.randrange(len(own))]
            else:
                own.insert(rng.randrange(1, len(own)), "added")
        docs.append((item, " ".join(own if item % 2 else invented_words(rng, 50) + own + invented_words(rng, 50))))
    texts = spark.createDataFrame(docs, "doc_id long, text string")
    found = find_benchmark_leaks(texts, spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id and r.edits <= 6 for r in found) and len(found) >= 0.95 * len(items)
    assert all(abs(r.start_word - (0 if r.doc_id % 2 else 50)) <= 3 for r in found)


def test_toxicity_on_held_out_texts(spark):
    # Texts and insults are made up for the test.
    rng = random.Random(4)
    common = invented_words(rng, 400)
    rows = []
    for i in range(1600):
        words, toxic = rng.choices(common, k=rng.randrange(5, 80)), int(i % 5 == 0)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Blorgface", "snurk"])
        rows.append((" ".join(words), toxic, rng.choice(["aa", "bb", None])))
    columns = "text string, toxic int, lang string"
    model = fit_toxicity(spark.createDataFrame(rows[:1200], columns))
    scored = score_toxicity(spark.createDataFrame(rows[1200:] + [(None, 0, None), ("", 0, "aa"), ("fine " * 50000, 0, "zz")], columns), model).collect()
    assert len(scored) == 403 and all(0 <= r.toxicity <= 1 for r in scored)
    assert sum(r.is_toxic == bool(r.toxic) for r in scored) >= 0.95 * len(scored)
    nothing = fit_toxicity(spark.createDataFrame([], columns))
    assert [r.is_toxic for r in score_toxicity(spark.createDataFrame(rows[:3], columns), nothing).collect()] == [False] * 3
