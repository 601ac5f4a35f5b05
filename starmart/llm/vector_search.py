"""Exact top-k search by inner product, dimension block by dimension block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import staged, table

#: Dimensions whose products are added between two rounds of pruning.
DIMENSIONS = 16


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """``vector`` scaled and floored to whole numbers; NULL when it is NULL, empty or has a part that is no number."""
    valid = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(valid & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """The ``k`` rows of the largest inner product with each query, ties included: query, row and product.

    Rows lie in columns, one per dimension.  After each block of dimensions a
    row can gain at most the product of the norms of what remains; rows that
    can't reach the k-th best known product are dropped from all later blocks.
    """
    columns = np.ascontiguousarray(rows.T, np.float64)  # exact for sums below 2**53
    cuts = [*range(0, len(columns), DIMENSIONS), len(columns)]
    left = np.array([np.sqrt((columns[c:] ** 2).sum(0)) for c in cuts[1:]])
    for query, own in zip(queries.astype(np.float64), query_ids):
        alive = np.flatnonzero(row_ids != own)
        products = np.zeros(len(alive))
        for b, (start, end) in enumerate(zip(cuts, cuts[1:])):
            products = products + query[start:end] @ (columns[start:end, alive] if b else columns[start:end])[
                :, slice(None) if b else alive]
            if len(alive) > k:
                most = products + np.sqrt((query[end:] ** 2).sum()) * left[b][alive] * (1 + 1e-12)
                likely = np.argpartition(most, -k)[-k:]
                known = np.min(query[end:] @ columns[end:, alive[likely]] + products[likely])
                keep = most >= known - 0.5  # products are whole numbers
                alive, products = alive[keep], products[keep]
        top = np.sort(products)[-k:][:1]
        keep = products >= top if len(top) else slice(0)
        yield own, row_ids[alive[keep]], products[keep].astype(np.int64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = 1024, row_block: int = 16_384) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as
    floor(256 * x).  Every block of queries meets every block of rows in a task
    of its own, which returns ``k`` rows a query; the best of these are ranked,
    ties by smaller ``vec_id``.  Vectors that are NULL, empty or hold anything
    but finite numbers take no part, and vectors of another length are never
    compared.  Rows with the query's id are its own; a repeated query counts
    once.  An empty table gives no rows.
    """
    valid = staged(vectors.select("vec_id", whole_numbers("embedding").alias("v"), is_query.alias("asks"))
                   .where("v is not null and vec_id is not null"), "vectors")
    size = valid.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    q, r = -(-size.queries // query_block) or 1, -(-size.rows // row_block) or 1
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    asked = valid.where("asks").dropDuplicates(["vec_id"]).select(
        "vec_id", "v", F.lit(True).alias("asks"), (place % q).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(r - 1))).alias("r"))
    given = valid.select("vec_id", "v", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(q - 1))).alias("q"),
                         (place % r).alias("r"))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy(bool)
        found = []
        if asks.any() and not asks.all():
            vectors_, ids = np.vstack(block["v"]), block["vec_id"].to_numpy()
            for own, rows, products in best_products(vectors_[asks], ids[asks], vectors_[~asks], ids[~asks], k):
                order = np.lexsort((rows, -products))[:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": rows[order], "score": products[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    blocks = asked.unionByName(given.withColumn("q", F.col("q").cast("long"))).withColumn("length", F.size("v"))
    best = blocks.groupBy("q", "r", "length").applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` to every row whose id is divisible by 50."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
