"""Source targets and the words taken of each document, against a plain mix."""

import random

import pytest

from starmart.llm.mixing import mix, take

SCHEMA = "doc_id long, source string, text string, size string, n_chars int"


def _targets(sizes, weights=(5, 2, 1), repeats=3):
    """Share the total by weight; fix what is above its cap; share the rest anew."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = {s: weight[s] for s in sizes if s not in fixed}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = {s: repeats * sizes[s] for s in share if share[s] > repeats * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def test_against_plain_mix(spark):
    rnd = random.Random(1)
    sources = [None, "", "a", "B", "é", "z", "c", "d"]
    rows = [(i, sources[min(7, int(rnd.expovariate(0.5)))], "w " * rnd.choice([0, 1, 5, 300]), "clash", 1)
            for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mix(docs, rows_per_block=20).collect()
    sizes = {}
    for _, source, text, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want = _targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in out:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        assert r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert len(out) == 600
    again = mix(docs.repartition(7), rows_per_block=20).collect()
    assert sorted((r.doc_id, r.taken) for r in out) == sorted((r.doc_id, r.taken) for r in again)
    corpus = take(docs).collect()
    words = {}
    for r in corpus:
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
        assert r.n_chars == len(r.text)
    assert {r.doc_id: r.taken for r in out if r.taken} == {i: n for i, n in words.items() if n}


def test_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix(empty).count() == 0 and take(empty).count() == 0
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "a", "x y", "", 3), (2, "a", "w " * 200_000, "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert mix(docs).count() == 4
    assert sum(r.taken for r in mix(docs).collect()) == 200_002
    assert take(docs).columns == docs.columns
    nothing = spark.createDataFrame(rows[:2], SCHEMA)
    assert [r.taken for r in mix(nothing).collect()] == [0, 0]


def test_texts_that_share_an_id(spark):
    docs = spark.createDataFrame([(1, "a", "x y", "", 3), (1, "a", "v " * 50, "", 100), (2, "b", "w " * 30, "", 60)], SCHEMA)
    taken = sum(r.taken for r in mix(docs).collect())
    assert sum(len(r.text.split()) for r in take(docs).collect()) == taken


def test_equal_rows_give_the_words_that_the_mix_takes(spark):
    rows = [(1, "a", "v " * 200, "", 400)] * 10 + [(2, "b", "w " * 30, "", 60), (None, "a", "x y", "", 3), (None, "a", "x y", "", 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    planned, given = {}, {}
    for r in mix(docs).collect():
        planned[r.source] = planned.get(r.source, 0) + r.taken
    for r in take(docs).collect():
        given[r.source] = given.get(r.source, 0) + len(r.text.split())
    assert given == planned and 0 < planned["a"] < 2004
