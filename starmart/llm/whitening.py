"""Embedding whitening from exact integer cross-products, counted on bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import staged, table


def integer_codes(vectors: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vectors`` with ``codes``: each entry of ``embedding`` as floor(``steps`` * entry) + ``offset``.

    Rows whose vector is NULL or holds a NULL or non-finite entry are left out.
    Entries beyond 2**31 steps count as 2**31, so that sums stay exact.
    """
    entry = F.col("embedding")
    finite = F.forall(entry, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    bound = F.lit(2.0 ** 31)
    codes = F.transform(entry, lambda c: F.floor(F.greatest(-bound, F.least(bound, c.cast("double") * steps)))
                        + F.lit(offset).cast("long"))
    return vectors.where(entry.isNotNull() & finite).withColumn("codes", codes)


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("codes").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def plane_products(values: np.ndarray, bits: int) -> np.ndarray:
    """``values.T @ values`` of whole numbers from 0 below 2**``bits``, exactly.

    Bit ``k`` of every row's entry in one dimension is one bit plane, packed
    into 64-bit words.  Two planes share as many rows as their AND has bits,
    and each such row adds the product of the two bits' weights.
    """
    rows, width = values.shape
    packed = np.zeros((bits * width, -(-rows // 64) * 8), np.uint8)
    for k in range(bits):
        plane = np.packbits((values >> k).astype(np.uint8) & 1, axis=0)
        packed[k * width:(k + 1) * width, :len(plane)] = plane.T
    planes = packed.view(np.uint64)
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for p, plane in enumerate(planes):
        shared[p, p:] = shared[p:, p] = np.bitwise_count(planes[p:] & plane).sum(axis=1, dtype=np.int64)
    total = np.zeros((width, width), object)
    for k in range(bits):
        for m in range(bits):
            block = shared[k * width:(k + 1) * width, m * width:(m + 1) * width]
            total += block.astype(object) << (k + m)
    return total


def _cross_products(low: np.ndarray, bits: int):
    """Arrow function: a partition's cross-products of codes above ``low``, one row per pair of dimensions."""
    i, j = np.triu_indices(len(low))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(low), len(low)), object)
        for batch in batches:
            total += plane_products(_matrix(batch, len(low)) - low, bits)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                                          pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38))], ["i", "j", "v"])
    return scatter


class Whitening:
    """What a fit learns: size ``n`` and per-dimension ``sums`` of its distinct vectors, and the ``basis``.

    ``explained`` is each component's share of the whole variance.
    """

    def __init__(self, n: int, sums: list[int], covariance: np.ndarray, components: int):
        self.n, self.sums = n, np.array(sums, np.int64)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1], vectors[:, ::-1]
        # Directions without variance, up to rounding, can't be scaled to one.
        kept = np.flatnonzero(values > values[0] * len(values) * np.finfo(float).eps)[:components]
        vectors = vectors[:, kept] * np.sign(vectors[np.abs(vectors[:, kept]).argmax(axis=0), kept])
        self.basis = vectors / np.sqrt(values[kept])
        self.explained = (values[kept] / np.trace(covariance)).tolist()

    def centred(self, codes: np.ndarray) -> np.ndarray:
        """``n`` times each code's distance from the mean, exactly."""
        return self.n * codes - self.sums

    def apply(self, codes: np.ndarray) -> np.ndarray:
        return self.centred(codes) / self.n @ self.basis


def fit(distinct: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on ``codes`` of one length, every row counted once; None for an empty table.

    Only figures per pair of dimensions reach the driver.  They are exact: the
    covariance is centred as whole numbers and rounded once.
    """
    stats = distinct.select(F.posexplode("codes").alias("i", "code")).groupBy("i").agg(
        F.min("code").alias("low"), F.max("code").alias("high"), F.sum("code").alias("total"),
        F.count("*").alias("n")).orderBy("i").collect()
    if not stats:
        return None
    n, low = stats[0]["n"], [s["low"] for s in stats]
    bits = max(1, max(s["high"] - s["low"] for s in stats).bit_length())
    cells = distinct.select("codes").mapInArrow(_cross_products(np.array(low, np.int64), bits), "i int, j int, v decimal(38,0)") \
        .groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    above = [s["total"] - n * s["low"] for s in stats]
    covariance = np.zeros((len(low), len(low)))
    for c in cells:
        covariance[c["i"], c["j"]] = covariance[c["j"], c["i"]] = (n * int(c["v"]) - above[c["i"]] * above[c["j"]]) / n ** 2
    return Whitening(n, [s["total"] for s in stats], covariance, components)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened ``distinct`` vectors misses the identity."""
    size = len(model.explained)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = model.apply(_matrix(batch, len(model.sums)))
            total += white.T @ white
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "v"])

    cells = distinct.select("codes").mapInArrow(scatter, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    worst = cells.agg(F.max(F.abs(F.col("v") / model.n - (F.col("i") == F.col("j")).cast("double")))).first()[0]
    return worst or 0.0


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Vectors rotated to their principal components and scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; entries count in whole
    ``steps`` per unit (see :func:`integer_codes`), and the fit takes each
    distinct vector once, so copies don't tilt it.  Returns per usable row
    ``vec_id``, ``whitened`` (up to ``components`` values, fewer if the
    vectors vary in fewer directions), ``explained`` (share of the variance
    by component), ``deviation`` (squared distance from the mean times n
    squared, exact; NULL beyond 63 bits), ``n`` (distinct vectors) and
    ``identity_error`` (largest error of the whitened covariance).  Only
    vectors of the most frequent length take part (ties: the longest); rows that share an
    id stay apart; an empty table gives no rows.
    """
    usable = integer_codes(vectors, steps, offset).select("vec_id", "codes").where(F.size("codes") > 0)
    distinct = staged(usable.select("codes").distinct(), "distinct-vectors")
    usual = distinct.groupBy(F.size("codes").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0
    distinct = distinct.where(F.size("codes") == width)
    model = fit(distinct, components)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, whitened array<double>, deviation long"
    if model is None:
        error, n, explained = 0.0, 0, []
    else:
        error, n, explained = identity_error(distinct, model), model.n, model.explained

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _matrix(batch, width)
            away = model.centred(codes)
            white = model.apply(codes)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 62.9
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists, pa.array((away ** 2).sum(axis=1), mask=~fits)],
                                             ["vec_id", "whitened", "deviation"])

    return usable.where(F.size("codes") == width).mapInArrow(project, schema).withColumns({
        "explained": F.array(*map(F.lit, explained)).cast("array<double>"), "n": F.lit(n).cast("long"),
        "identity_error": F.lit(float(error))})


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """``embeddings`` whitened, one row per vector and component."""
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return whiten(table(spark, folder, "embeddings")).select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "part.whitened", "part.explained",
        "identity_error")
