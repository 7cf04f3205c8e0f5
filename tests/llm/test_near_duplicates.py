"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from admart.llm.common import linked_groups
from admart.llm.near_duplicates import near_duplicate_groups


def brute_force(rows: dict[int, str | None], width: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = ({tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
                     if len(words) >= width else {tuple(words)} if words else set())
    group = {key: key for key in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in rows}


def invented_texts(seed: int) -> dict[int, str | None]:
    """Texts made up for the test: copies with some words changed, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(4))
    rows: dict[int, str | None] = {}
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 5, 40, 200]))]
        for changes in (0, 0, 1, 2, 4, 8):
            words = list(base)
            for _ in range(changes if len(base) > 10 else 0):
                words[rng.randrange(len(words))] = word()
            rows[len(rows)] = rng.choice([" ", "\n", " \t"]).join(words)
    for odd in (None, "", " \n\t", "One", "one ", " ", "A b c d", "a B\x0bc d", "x " * 30000):
        rows[len(rows)] = odd
    return rows


def test_groups_equal_brute_force(spark):
    rows = invented_texts(5)
    table = spark.createDataFrame([(k, v, "x") for k, v in rows.items()],
                                  "doc_id long, text string, id string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_duplicate_groups(table, shingle_words=4).collect()}
    assert found == brute_force(rows, 4)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_chains_and_stars_form_groups(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    found = {r.id: r.group_id for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{100 + i: 100 for i in range(50)}}
