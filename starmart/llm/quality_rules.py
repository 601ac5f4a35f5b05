"""Keep or reject documents by plain rules and boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.boosting import Trees, fit
from starmart.llm.corpus import labelled, staged, table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Statistics that the trees see, and the sign in which each may move the probability of good quality.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "duplicate_lines": -1, "repeated_words": -1, "exclamations": -1,
            "capitals": -1, "distinct_words": 0, "words_per_line": 0, "digits": 0, "other_marks": 0}
#: Least probability of good quality, and the most labelled documents that the trees are fitted on.
KEEP_FROM, SAMPLE = 0.3, 20_000


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if found[w] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def statistics(text: str | None) -> list[float]:
    """The counts named in COUNTS, then the statistics named in FEATURES; all 0 for NULL."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    twice, again = len(lines) - len(set(lines)), repeated_words(words)
    n, c = max(1, len(words)), max(1, chars)
    return [len(words), chars, symbols, twice, again,
            np.log1p(len(words)), chars / n, symbols / n, twice / max(1, len(lines)), again / n, text.count("!") / n,
            sum(map(str.isupper, text)) / c, len(set(words)) / n, n / max(1, len(lines)), sum(map(text.count, "0123456789")) / c,
            sum(map(text.count, ".,;:?")) / n]


def measured(text: str) -> Column:
    """:func:`statistics` of a text column, as an array."""
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])
    return measure(text)


def fit_rules(stats: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Trees for ``labels.quality``, fitted on at most ``sample`` labelled rows of ``stats`` (doc_id, stats)."""
    rows = labelled(stats.withColumnRenamed("stats", "text"), labels, "quality", sample).toPandas()
    if rows.empty:
        return fit(np.zeros((0, len(FEATURES))), np.zeros(0))
    rows = rows.sort_values("doc_id")
    return fit(np.vstack(rows["text"])[:, len(COUNTS):], rows["label"].to_numpy(float), list(FEATURES.values()))


def verdict(stats: str, model: Trees) -> Column:
    """Probability of good quality by the trees, for a column of :func:`measured` statistics."""
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.vstack(rows)[:, len(COUNTS):]) if len(rows) else [], dtype=float)
    return score(stats)


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, base rules and verdict of every document.

    A document fails the base rules with under 50 words or with over half of
    its words in repeated 3-word windows.  Of the others those are kept to
    which boosted trees, fitted on the labelled part of ``docs``, give a
    probability of good quality of at least KEEP_FROM.  NULL and empty texts
    have counts of 0 and fail; repeated rows are judged each; an empty table
    gives no rows, and without labels the base rules alone decide.
    """
    return _judged(docs.select("doc_id", measured("text").alias("stats")), labels)


def _judged(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict beside the other columns of ``measures`` (``stats`` and at least ``doc_id``)."""
    stats = staged(measures, "statistics")
    model = fit_rules(stats, labels)
    counts = [F.col("stats")[i].cast("long").alias(name) for i, name in enumerate(COUNTS)]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    others = [c for c in stats.columns if c != "stats"]
    return (stats.select(*others, *counts, verdict("stats", model).alias("quality")).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= KEEP_FROM)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`apply_rules` keeps, unchanged.

    Rows that share an id but not their text are judged each on its own.
    """
    measures = docs.select("doc_id", F.xxhash64("text").alias("__text"), measured("text").alias("stats"))
    good = _judged(measures, labels).where("kept").select(F.col("doc_id").alias("__id"), "__text").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__text"))
    return docs.join(good, same, "left_semi")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``, with trees fitted on ``labels``."""
    return apply_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
