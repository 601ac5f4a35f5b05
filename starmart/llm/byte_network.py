"""A byte-level convolutional network that scores text quality."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import held_out, labelled, table

#: Bytes in half a chunk: chunks of two halves overlap by one.
HALF = 256
#: Most labelled documents that the network is trained on.
SAMPLE = 4000
#: Score from which a document counts as good.
GOOD_FROM = 0.3


class Network(NamedTuple):
    """``filters`` holds the weight of each byte value at each place of each filter."""
    filters: np.ndarray  # place, byte, filter
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def _padded(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in whole halves, at least two each, and the number of halves of each.

    At least ``width`` - 1 zeros follow a text, so that no window that starts in it reaches the next one.
    """
    halves = [max(2, -(-(len(t) + width - 1) // HALF)) for t in texts]
    return np.frombuffer(b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, halves)), np.uint8), np.array(halves)


def _pooled(net: Network, data: np.ndarray, halves: np.ndarray, where: bool = False):
    """Largest response of every filter in each half (and its place), over windows within one text."""
    width = len(net.filters)
    final = np.zeros(len(data) // HALF, bool)
    final[np.cumsum(halves) - 1] = True
    ahead = np.concatenate((data, np.zeros(width, np.uint8)))
    tops, places = [], []
    for at in range(0, len(data), 64 * HALF):
        n = min(64 * HALF, len(data) - at)
        out = net.filters[0][ahead[at:at + n]]
        for k in range(1, width):
            out += net.filters[k][ahead[at + k:at + k + n]]
        out = out.reshape(-1, HALF, out.shape[1])
        # Windows that start here reach into the next text.
        out[final[at // HALF:at // HALF + len(out)], HALF - width + 1:] = -np.inf
        if where:
            best = out.argmax(1)
            places.append(best + (at + HALF * np.arange(len(out)))[:, None])
            tops.append(np.take_along_axis(out, best[:, None], 1)[:, 0])
        else:
            tops.append(out.max(1))
    return np.concatenate(tops), np.concatenate(places) if where else None


def _logits(net: Network, tops: np.ndarray, halves: np.ndarray):
    """Mean over each text's chunks of the weighted responses."""
    last = np.cumsum(halves) - 1
    inner = np.ones(len(tops), bool)
    inner[last] = False
    left = np.flatnonzero(inner)  # chunk i holds halves i and i + 1 of one text
    second = tops[left + 1] > tops[left]
    active = np.tanh(np.where(second, tops[left + 1], tops[left]) + net.bias)
    text = np.repeat(np.arange(len(halves)), halves - 1)
    logits = np.bincount(text, (active * net.weights).sum(1), len(halves)) / (halves - 1) + net.offset[0]
    return logits, (left, second, active, text)


def score(net: Network, texts: list[bytes]) -> np.ndarray:
    """Probability of good quality of each whole text."""
    if not texts:
        return np.zeros(0)
    data, halves = _padded(texts, len(net.filters))
    return 1 / (1 + np.exp(-_logits(net, _pooled(net, data, halves)[0], halves)[0]))


def train(texts: list[bytes], labels: np.ndarray, filters: int = 16, width: int = 6, steps: int = 600,
          batch: int = 32, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit the network by ``steps`` steps of Adam on the logistic loss; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    net = Network(rng.normal(0, 0.3, (width, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
                  rng.normal(0, 0.3, filters).astype(np.float32), np.array([np.log(prior / (1 - prior))], np.float32))
    first, second, step = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net], 0
    while step < steps and len(texts):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            data, halves = _padded([texts[i] for i in rows], width)
            tops, places = _pooled(net, data, halves, where=True)
            logits, (left, later, active, text) = _logits(net, tops, halves)
            error = (1 / (1 + np.exp(-logits)) - labels[rows]) / len(rows)
            each = (error / (halves - 1))[text][:, None]
            back = each * net.weights * (1 - active ** 2)
            grad_filters = np.zeros_like(net.filters)
            source = np.where(later, places[left + 1], places[left])
            ahead = np.concatenate((data, np.zeros(width, np.uint8)))
            for k in range(width):
                np.add.at(grad_filters[k], (ahead[source + k], np.arange(filters)[None, :]), back)
            grads = (grad_filters, back.sum(0), (each * active).sum(0) + 1e-4 * net.weights, np.array([error.sum()]))
            step += 1
            for p, g, m, v in zip(net, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def scores(text: str, net: Network) -> Column:
    """:func:`score` of a text column; NULL counts as empty."""
    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(texts), 64):
            found.append(score(net, [(t or "").encode() for t in texts.iloc[at:at + 64]]))
        return pd.Series(np.concatenate(found) if found else [], dtype=float)
    return quality(text)


def fit_network(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on at most ``sample`` documents with a ``quality`` label, none of them held out."""
    rows = labelled(docs, labels, "quality", sample).toPandas().sort_values("doc_id")
    return train([(t or "").encode() for t in rows["text"]], rows["label"].to_numpy(float))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document by a network that sees nothing but its bytes.

    Returns ``doc_id``, ``held_out`` (never trained on), ``score`` (0 to 1) and
    ``predicted`` (1 from GOOD_FROM on).  NULL and empty texts are scored as
    empty; repeated rows are scored each; an empty table gives no rows, and
    without labels every score is near one half.
    """
    net = fit_network(docs, labels)
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), scores("text", net).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every row of ``documents``, learnt from ``labels``."""
    return classify(table(spark, folder, "documents"), table(spark, folder, "labels"))
