"""Top-k results equal a full matrix product."""

import random

from pyspark.sql import functions as F

from starmart.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, rank string"


def test_against_full_product(spark):
    rnd = random.Random(4)
    rows = [(i, [rnd.choice([-1.0, 0.5, 0.25, rnd.random()]) for _ in range(40)], "clash") for i in range(700)]
    rows += [(1000 + i, rows[5][1], "") for i in range(20)]  # ties
    ints = {i: [int(256 * x // 1) for x in spark_floats(v)] for i, v, _ in rows}
    want = set()
    for q in ints:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:5]
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    docs = spark.createDataFrame(rows, SCHEMA)
    for blocks in ({}, {"query_block": 4, "row_block": 100}):
        assert {tuple(r) for r in nearest(docs, F.col("vec_id") % 50 == 0, **blocks).collect()} == want


def spark_floats(values):
    """As 32-bit floats."""
    import numpy as np
    return np.array(values, np.float32).astype(float)


def test_odd_rows(spark):
    every = F.col("vec_id") % 50 == 0
    assert nearest(spark.createDataFrame([], SCHEMA), every).count() == 0
    rows = [(0, [1.0, 2.0], ""), (0, [1.0, 2.0], ""), (1, None, ""), (2, [None, 1.0], ""), (3, [float("nan"), 1.0], ""),
            (4, [float("inf"), 1.0], ""), (5, [1.0], ""), (6, [], ""), (None, [1.0, 1.0], ""), (7, [0.5, 0.5], "")]
    out = nearest(spark.createDataFrame(rows, SCHEMA), every).collect()
    assert [tuple(r) for r in out] == [(0, 1, 7, 256 * 128 + 512 * 128)]
