"""Severity of hostile language by cumulative-link ordinal regression."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import labelled, staged, table

#: Grades of severity; 0 is clean.
GRADES = 4
#: Probability of any toxicity from which a document counts as toxic: a document with one or two hostile words reaches it.
TOXIC_FROM = 0.2
#: Most labelled documents to fit on, which also bounds the vocabulary.
SAMPLE = 20_000
#: Beginnings of a word that stand for its inflected forms.
STEMS = (4, 5, 6)
LETTERS = re.compile(r"\w+")


class Severity(NamedTuple):
    """Word weights shared by all grades, and the rising thresholds between grades."""
    words: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, x: np.ndarray) -> np.ndarray:
        """Probability that the grade exceeds 0, 1, ... for rows of word scores ``x``."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (x @ self.weights)[:, None], -60, 60)))


class Marks(dict):
    """Vocabulary numbers of a word and its beginnings, worked out when a word is first read."""

    def __init__(self, words: dict[str, int]):
        super().__init__()
        self.words = words

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= 1 << 20:
            self.clear()
        forms = {word, *(word[:n] for n in STEMS if len(word) > n)}
        self[word] = found = [self.words[f] for f in forms if f in self.words]
        return found


def word_counts(text: str | None, marks: Marks) -> Counter:
    """How often the vocabulary occurs in a whole text, whatever the case."""
    found = LETTERS.findall((text or "").lower())
    return Counter(i for hits in map(marks.__getitem__, found) if hits for i in hits)


def features(texts, marks: Marks) -> np.ndarray:
    """Sparse word counts, damped by a logarithm, as rows."""
    x = np.zeros((len(texts), len(marks.words)), np.float32)
    for row, text in zip(x, texts):
        for word, n in word_counts(text, marks).items():
            row[word] = np.log1p(n)
    return x


def vocabulary(sample: DataFrame) -> list[str]:
    """Words and word beginnings in three or more toxic documents of ``sample`` (text, label) and 20 times as often there as in clean ones."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))
    stems = [F.transform(F.filter(found, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.substring(w, 1, n)) for n in STEMS]
    words = F.array_distinct(F.flatten(F.array(found, *stems)))
    seen = sample.select("label", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    n = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    ratio = (F.col("toxic") / (n.toxic or 1)) / ((F.col("clean") + 0.5) / (n.clean or 1))
    return [r.word for r in seen.where((F.col("toxic") >= 3) & (ratio >= 20))
            .orderBy(F.desc("toxic"), "word").collect()]


def grades(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades for documents labelled toxic or not: 0 if not, else 1 to 3 by thirds of their hostile words."""
    heat = x.sum(1)
    if not toxic.any():
        return np.zeros(len(x), int)
    cuts = np.quantile(heat[toxic == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    return np.where(toxic == 1, 1 + np.searchsorted(cuts, heat, "right"), 0)


def fit_severity(x: np.ndarray, grade: np.ndarray, words: list[str], steps: int = 400, rate: float = 0.1) -> Severity:
    """Maximum likelihood of the ordered grades by Adam; thresholds keep their order as sums of positive gaps."""
    # Rows without any feature are alike: one of them stands for all.
    bare = ~x.any(1) & (grade == 0)
    weight = np.append(np.ones((~bare).sum()), bare.sum())[:, None]
    x = np.vstack((x[~bare], np.zeros((1, x.shape[1])))).astype(float)
    grade, n, width = np.append(grade[~bare], 0), len(grade), x.shape[1]
    target = (grade[:, None] > np.arange(GRADES - 1)).astype(float)
    params = np.concatenate((np.full(width, 0.5), [3.0], np.zeros(GRADES - 2)))
    first, second = np.zeros_like(params), np.zeros_like(params)
    index = {w: i for i, w in enumerate(words)}
    for step in range(1, steps + 1 if n else 1):
        gaps = np.exp(params[width + 1:])
        thresholds = params[width] + np.concatenate(([0.0], np.cumsum(gaps)))
        model = Severity(index, params[:width], thresholds)
        # Each threshold is a yes-or-no question about the same weighted sum.
        error = weight * (model.above(x) - target) / n
        by_threshold = -error.sum(0)
        grad = np.concatenate((x.T @ error.sum(1) + 1e-4 * params[:width], [by_threshold.sum()],
                               gaps * by_threshold[::-1].cumsum()[::-1][1:]))
        first += 0.1 * (grad - first)
        second += 0.01 * (grad * grad - second)
        params -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Severity(index, params[:width], params[width] + np.concatenate(([0.0], np.cumsum(np.exp(params[width + 1:])))))


def severity(text: str, model: Severity) -> Column:
    """Expected grade and probability of any toxicity for a text column."""
    @F.pandas_udf("severity double, toxicity double")
    def rate(texts: pd.Series) -> pd.DataFrame:
        marks = Marks(model.words)
        above = np.concatenate([model.above(features(texts.iloc[i:i + 512].tolist(), marks))
                                for i in range(0, len(texts), 512)] or [np.zeros((0, GRADES - 1))])
        return pd.DataFrame({"severity": above.sum(1), "toxicity": above[:, 0]})
    return rate(text)


def rate_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Expected severity (0 to 3) of every document, and whether it counts as toxic.

    The model is fitted on at most ``sample`` documents with a ``toxic`` label.
    Labels say yes or no only, so toxic ones are graded 1 to 3 by thirds of their hostile words.
    ``toxic`` is 1 from a toxicity of TOXIC_FROM on.  NULL and empty texts
    score as texts without hostile words; repeated rows are rated each; an
    empty table gives no rows, and without toxic labels nothing is toxic.
    """
    known = staged(labelled(docs, labels, "toxic", sample), "toxicity-sample")
    words = vocabulary(known)
    index = {w: i for i, w in enumerate(words)}

    @F.pandas_udf("array<int>")
    def counts(texts: pd.Series) -> pd.Series:
        # Pairs of word number and count, one after another.
        marks = Marks(index)
        return pd.Series([[v for pair in word_counts(t, marks).items() for v in pair] for t in texts])
    rows = known.select("doc_id", "label", counts("text").alias("counts")).toPandas().sort_values("doc_id")
    x = np.zeros((len(rows), len(words)), np.float32)
    for row, found in zip(x, rows["counts"]):
        row[np.asarray(found[::2], int)] = np.log1p(found[1::2])
    model = fit_severity(x, grades(x, rows["label"].to_numpy()), words)
    return (docs.select("doc_id", severity("text", model).alias("s")).select("doc_id", "s.severity", "s.toxicity")
            .withColumn("toxic", (F.col("toxicity") >= TOXIC_FROM).cast("int")))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from ``labels``."""
    return rate_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
