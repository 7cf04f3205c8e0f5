"""Embedding links against brute force, and masked scores on word order."""

from __future__ import annotations

import random

import numpy as np

from admart.llm.embedding_duplicates import link_recall, near_duplicate_vectors
from admart.llm.masked_scores import score_texts


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 24))
    dense = base[:1] + rng.normal(scale=0.15, size=(600, 24))
    vectors = np.concatenate((base, base[:60] + rng.normal(scale=0.2, size=(60, 24)), dense, base[5:6], base[5:6])).astype(np.float32)
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(2000 + i, v, i) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, id int")
    found = near_duplicate_vectors(table)
    got = {r.vec_id: r for r in found.collect()}
    units = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    assert len(got) == len(rows) + len(odd)
    assert all((got[2000 + i].n_links, got[2000 + i].component_id) == (0, 2000 + i) for i in range(len(odd)))
    assert all(got[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert sum(got[i].n_links for i in range(len(rows))) >= 0.97 * linked.sum()
    assert link_recall(table.where("vec_id < 2000"), found, every=10) >= 0.9
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def linked_pairs(vectors):
    units = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    return linked


def test_copies_of_two_linked_vectors_are_one_group(spark):
    one, two = np.eye(8)[0], 0.95 * np.eye(8)[0] + np.sqrt(1 - 0.95**2) * np.eye(8)[1]
    rows = [(i, (one if i % 2 else two).tolist()) for i in range(40)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(39, 0)} and sum(r.kept for r in got) == 1


def test_links_in_a_crowded_region_are_found(spark):
    # A third of the vectors have cosines around 0.75 to each other, some pairs more than 0.9.
    rng = np.random.default_rng(5)
    crowd = rng.normal(size=32) + rng.normal(scale=0.58, size=(4000, 32))
    vectors = np.concatenate((crowd, crowd[:1000] + rng.normal(scale=0.3, size=(1000, 32)), rng.normal(size=(7000, 32))))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = np.array([r.n_links for r in near_duplicate_vectors(table).orderBy("vec_id").collect()])
    links = linked_pairs(vectors).sum(axis=1)
    assert (got <= links).all() and got.sum() >= 0.998 * links.sum()


def test_scores_prefer_the_corpus_word_order(spark):
    # A made-up language in which every word has a fixed successor most of the time.
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)]

    def sentence() -> list[str]:
        at, out = rng.randrange(30), []
        for _ in range(120):
            out.append(words[at])
            at = (at * 7 + 1) % 30 if rng.random() < 0.9 else rng.randrange(30)
        return out

    own = [sentence() for _ in range(1500)]
    mixed = [rng.sample(s, len(s)) for s in own[:40]]
    rows = [(i, " ".join(s), "x") for i, s in enumerate(own + mixed)] + [(5000, None, "x"), (5001, " ", "x")]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(2)).collect()}
    ordered = np.mean([got[i].mean_log_likelihood for i in range(40)])
    shuffled = np.mean([got[1500 + i].mean_log_likelihood for i in range(40)])
    assert ordered > shuffled + 0.2
    assert (got[5000].n_words, got[5000].log_likelihood, got[5001].mean_log_likelihood) == (0, 0, None)
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
