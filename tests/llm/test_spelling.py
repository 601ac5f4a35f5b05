"""Spelling variants against comparisons of all word pairs."""

from __future__ import annotations

import random

import numpy as np

from starmart.llm.spelling import near_words, spelling_groups


def is_near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter separates two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected_near(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for w in counts:
        near = [v for v in counts if is_near(w, v)]
        if near:
            best = min(near, key=lambda v: (-counts[v], v))
            out[w] = (len(near), best, counts[best])
    return out


def made_up_words(letters: str, n: int, sizes: tuple[int, int]) -> dict[str, int]:
    rng = random.Random(5)
    words = {"".join(rng.choices(letters, k=rng.randint(*sizes))) for _ in range(n)}
    return {w: rng.randint(3, 40) for w in sorted(words)}


def found(df) -> dict[str, tuple]:
    return {r["word"]: (r["n_near"], r["best"], r["best_n"]) for r in df.collect()}


def test_near_words_across_cells_equal_all_pairs(spark):
    counts = made_up_words("abeéz", 700, (4, 7))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = expected_near(counts)
    assert len(want) > 300
    assert found(near_words(words, cell_words=20)) == want
    # Splits from a small sample leave some lengths without a tree; the words found stay the same.
    assert found(near_words(words, cell_words=20, sample=60)) == want


def test_anagrams_and_letters_beyond_the_counted_four(spark):
    counts = {w: 3 for w in ("aaaaaaab", "aaaaaaaa", "aaaaaaa", "baaaaaaa", "abcde", "edcba", "abcdé", "日本語版語", "日本語版", "日本語版誤")}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found(near_words(words)) == expected_near(counts)


def test_groups_follow_forms_to_the_last(spark):
    # Made-up counts: each word is at least twice as frequent as the one before.
    counts = {"color": 3, "colour": 6, "colours": 12, "kolors": 3, "other": 5, "othee": 3, "tiny": 9, "rare1": 2}
    rows = [(w, k) for w, n in counts.items() for k in range(n)] + [(None, 0)] * 4
    got = {r["word"]: r for r in spelling_groups(spark.createDataFrame(rows, "word string, n int")).collect()}
    assert set(got) == {"color", "colour", "colours", "kolors", "other", "othee"}
    assert {w: (r["form"], r["root"], r["form_n"]) for w, r in got.items()} == {
        "color": ("colour", "colours", 6), "colour": ("colours", "colours", 12), "colours": (None, "colours", None),
        "kolors": (None, "kolors", None), "other": (None, "other", None), "othee": (None, "othee", None)}
    assert (got["othee"]["n_near"], got["kolors"]["n_near"], got["colour"]["n_near"]) == (1, 0, 2)
    assert np.array_equal([got[w]["n"] for w in ("color", "colours")], [3, 12])


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([], "word string")).collect() == []
    assert spelling_groups(spark.createDataFrame([(None,), ("",)], "word string")).collect() == []
