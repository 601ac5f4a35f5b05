"""Whitening against plain linear algebra on small vectors."""

from __future__ import annotations

import numpy as np

from starmart.llm.whitening import plane_products, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_plane_products_are_exact():
    values = np.random.default_rng(3).integers(0, 1 << 30, (203, 5))
    assert (plane_products(values, 30) == values.astype(object).T @ values.astype(object)).all()


def test_whitened_vectors_equal_plain_linear_algebra(spark):
    rng = np.random.default_rng(8)
    plain = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    # Copies of one vector must not tilt the fit.
    vectors = np.concatenate([plain, np.repeat(plain[:1], 150, axis=0)])
    rows = [(i, [float(x) for x in v], "extra") for i, v in enumerate(vectors)]
    rows += [(900, None, None), (901, [float("nan")] * 6, None), (902, [None] + [1.0] * 5, None),
             (903, [float("inf")] * 6, None), (904, [1.0], None), (905, [], None)]
    got = sorted(whiten(spark.createDataFrame(rows, SCHEMA), components=4).collect(), key=lambda r: r["vec_id"])
    assert [r["vec_id"] for r in got] == list(range(450))

    codes = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    distinct = np.unique(codes, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = (codes - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    mine = np.array([r["whitened"] for r in got])
    assert np.allclose(mine * np.sign((mine * white).sum(axis=0)), white, atol=1e-8)
    assert [r["deviation"] for r in got] == ((n * codes - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(got[0]["explained"], values[::-1][:4] / values.sum())
    assert got[0]["n"] == n and got[0]["identity_error"] < 1e-9


def test_vectors_without_spread_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [0.5, 2.0], None), (1, [0.5, 2.0], None), (None, [0.5, 2.0], None)], SCHEMA)
    assert [(r["whitened"], r["deviation"], r["n"]) for r in whiten(same).collect()] == [([], 0, 1)] * 3
    line = spark.createDataFrame([(i, [i / 4, -i / 4, 3.0e38], None) for i in range(5)], SCHEMA)
    assert {len(r["whitened"]) for r in whiten(line).collect()} == {1}
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, None)], SCHEMA)).collect() == []
