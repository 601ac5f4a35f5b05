"""Spelling variants of words, found with k-d trees over their letter counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import staged

#: Letters are counted in 32 dimensions: a to z, and six that other letters share.
DIMENSIONS = 32
#: A dimension's count, capped at four, as that many set bits; so counts differ by the bits that differ.
UNARY = np.array([0b0, 0b1, 0b11, 0b111, 0b1111], np.uint64)


def code_points(words: list[str], length: int) -> np.ndarray:
    """The letters of words of one ``length``, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """The letter-count vector of each row of :func:`code_points`, packed into 128 bits."""
    plain = (letters >= 97) & (letters < 123)
    dimension = np.where(plain, letters - np.uint32(97), 26 + letters % 6).astype(np.int64)
    cells = np.arange(len(letters))[:, None] * DIMENSIONS + dimension
    counts = np.bincount(cells.ravel(), minlength=len(letters) * DIMENSIONS).reshape(-1, 2, 16)
    return np.bitwise_or.reduce(UNARY[np.minimum(counts, 4)] << np.arange(0, 64, 4, dtype=np.uint64), axis=2)


def missing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters, capped and pooled as counted, each row of ``a`` has beyond the same row of ``b``."""
    return np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64)


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + size), one after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class LetterTree:
    """k-d tree over letter counts: each node splits where a letter occurs at least some number of times.

    Node ``i`` holds the rows ``order[start[i]:end[i]]`` in the box from
    ``low[i]`` to ``high[i]``; its children are ``child[i]``, without the split's letter, and the
    next node, with it.  ``child`` is -1 for leaves, which hold at most
    ``leaf`` rows or equal counts only.
    """

    def __init__(self, counts: np.ndarray, leaf: int = 4):
        self.order = np.arange(len(counts))
        bits = np.unpackbits(counts.view(np.uint8), axis=1, bitorder="little")
        start, end = np.zeros(1, np.int64), np.array([len(counts)])
        levels, made = [], 0
        while len(start):
            made += len(start)
            size, child, plane = end - start, np.full(len(start), -1), np.zeros(len(start), np.int64)
            boxes = np.cumsum(size) - size
            rows = spans(start, size)
            held = counts[self.order[rows]]
            low, high = (op.reduceat(held, boxes, axis=0) if len(counts) else held for op in (np.bitwise_and, np.bitwise_or))
            big = np.flatnonzero((size > leaf) & (low != high).any(axis=1)) if len(counts) else np.zeros(0, np.int64)
            nexts = np.zeros((0, 2), np.int64)
            if len(big):
                size = size[big]
                rows, first, node = spans(start[big], size), np.cumsum(size) - size, np.repeat(np.arange(len(big)), size)
                held = bits[self.order[rows]]
                ones = np.add.reduceat(held, first, axis=0, dtype=np.int64)
                plane[big] = np.abs(2 * ones - size[:, None]).argmin(axis=1)
                side = held[np.arange(len(rows)), plane[big][node]]
                self.order[rows] = self.order[rows[np.argsort(2 * node + side, kind="stable")]]
                middle = end[big] - ones[np.arange(len(big)), plane[big]]
                child[big] = made + 2 * np.arange(len(big))
                nexts = np.column_stack((start[big], middle, middle, end[big])).reshape(-1, 2)
            levels.append((start, end, child, plane, low, high))
            start, end = nexts.T
        self.start, self.end, self.child, self.plane, self.low, self.high = map(np.concatenate, zip(*levels))

    def leaves(self, counts: np.ndarray, fewer: int, more: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf in which rows of ``counts`` may find partners.

        A partner may lack up to ``fewer`` of the row's letters and have up to
        ``more`` others.  Only the splits decide, so this also holds for rows
        that the tree was not built from.
        """
        bits = np.unpackbits(counts.view(np.uint8), axis=1, bitorder="little")
        row, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        lost = gained = np.zeros(len(counts), np.int64)
        found = []
        while len(row):
            leaf = self.child[node] < 0
            found.append((row[leaf], node[leaf]))
            row, node, lost, gained = (x[~leaf] for x in (row, node, lost, gained))
            has = bits[row, self.plane[node]].astype(np.int64)
            sides = [(row, self.child[node] + side, lost + (has > side), gained + (has < side)) for side in (0, 1)]
            row, node, lost, gained = (np.concatenate(x) for x in zip(*sides))
            near = (lost <= fewer) & (gained <= more)
            row, node, lost, gained = (x[near] for x in (row, node, lost, gained))
        row, node = (np.concatenate(x) for x in zip(*found)) if found else (row, node)
        return row, node


def close_counts(a: LetterTree, a_counts: np.ndarray, b: LetterTree, b_counts: np.ndarray,
                 fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs where b lacks up to ``fewer`` letters of a and has up to one other.

    Pairs of boxes are searched together; a pair is dropped as soon as the
    boxes lie too far apart.
    """
    i = j = np.zeros(min(len(a_counts), len(b_counts), 1), np.int64)
    while len(i):
        near = (missing(a.low[i], b.high[j]) <= fewer) & (missing(b.low[j], a.high[i]) <= 1)
        i, j = i[near], j[near]
        parts = (a.child[i] >= 0), (b.child[j] >= 0)
        ends = np.flatnonzero(~parts[0] & ~parts[1])
        width = b.end[j] - b.start[j]
        sizes = (a.end[i] - a.start[i]) * width
        # Leaves of equal counts can be large: their rows are compared some millions of pairs at a time.
        for first in range(0, int(sizes[ends].sum()), 1 << 22):
            done = np.cumsum(sizes[ends])
            at = np.arange(first, min(first + (1 << 22), int(done[-1])))
            of = np.searchsorted(done, at, side="right")
            pair, within = ends[of], at - (done - sizes[ends])[of]
            x = a.order[a.start[i[pair]] + within // width[pair]]
            y = b.order[b.start[j[pair]] + within % width[pair]]
            close = (missing(a_counts[x], b_counts[y]) <= fewer) & (missing(b_counts[y], a_counts[x]) <= 1)
            yield x[close], y[close]
        nexts = []
        for u, v in ((0, 0), (0, 1), (1, 0), (1, 1)):
            here = (parts[0] | parts[1]) & (parts[0] | (u == 0)) & (parts[1] | (v == 0))
            nexts.append((np.where(parts[0], a.child[i] + u, i)[here], np.where(parts[1], b.child[j] + v, j)[here]))
        i, j = (np.concatenate(x) for x in zip(*nexts))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the letters of each row of ``b`` are those of ``a`` with one replaced or one inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= a.shape[1]


def _routes(trees: dict[int, LetterTree]):
    """Arrow function: each word once in its own cell, and as a visitor wherever it may have near words.

    Of two near words of one length only one visits the other's cell: the one whose cell comes first.
    """
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for size, group in rows.groupby(rows["word"].str.len()):
                counts = letter_counts(code_points(group["word"].tolist(), size))
                everyone, own = np.arange(len(group)), np.zeros(len(group), np.int64)
                level, longer = (everyone[:0], own[:0]), (everyone, np.zeros_like(own))
                if size in trees:
                    row, cell = trees[size].leaves(counts, 0, 0)
                    own[row] = cell
                    row, cell = trees[size].leaves(counts, 1, 1)
                    level = row[cell > own[row]], cell[cell > own[row]]
                if size + 1 in trees:
                    longer = trees[size + 1].leaves(counts, 0, 1)
                for (row, cell), length, home in (((everyone, own), size, True), (level, size, False), (longer, size + 1, False)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), length, np.int32)), pa.array(cell), pa.array(np.full(len(row), home)),
                         pa.array(group["word"].to_numpy()[row], pa.string()), pa.array(group["n"].to_numpy()[row])],
                        ["length", "cell", "home", "word", "n"])
    return route


def _near_words(rows: pa.Table) -> pa.Table:
    """Per word of one cell and its visitors: the number of near words found here, and the most frequent of them."""
    rows = rows.to_pandas()
    length = int(rows["length"].iloc[0])
    # Near words are ranked by frequency, then in code-point order.
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    near, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))
    short = (rows["word"].str.len() < length).to_numpy()
    sides = {}
    for name, chosen in (("home", rows["home"].to_numpy()), ("level", ~short & ~rows["home"].to_numpy()), ("short", short)):
        at = np.flatnonzero(chosen)
        letters = code_points(rows["word"].iloc[at].tolist(), length - (name == "short"))
        counts = letter_counts(letters)
        sides[name] = at, letters, counts, LetterTree(counts)
    home, home_letters, home_counts, home_tree = sides["home"]
    for name, (at, letters, counts, tree) in sides.items():
        for x, y in close_counts(tree, counts, home_tree, home_counts, fewer=int(name != "short")):
            if name == "home":
                x, y = x[x < y], y[x < y]
            edit = one_edit(letters[x], home_letters[y])
            x, y = at[x[edit]], home[y[edit]]
            near += np.bincount(x, minlength=len(near)) + np.bincount(y, minlength=len(near))
            np.minimum.at(best, x, y)
            np.minimum.at(best, y, x)
    some = np.flatnonzero(near)
    top = rows.iloc[best[some]]
    return pa.table({"word": pa.array(rows["word"].to_numpy()[some], pa.string()), "near": near[some],
                     "best": pa.array(top["word"].to_numpy(), pa.string()), "best_n": top["n"].to_numpy()})


def near_words(vocabulary: DataFrame, cell_words: int = 20_000, sample: int = 100_000) -> DataFrame:
    """For each ``word`` (with frequency ``n``) that has near words: their number and the most frequent one.

    Words are near when one inserted, deleted or replaced letter turns one
    into the other.  One such edit moves at most one letter count down and one up, so
    only words of equal or neighbouring length whose counts lie that close are
    compared letter by letter.  The words of each length are dealt to cells,
    the leaves of a k-d tree, of about ``cell_words`` each, and every cell is
    searched by a task of its own.  The trees' splits come from about
    ``sample`` words; they decide how even the cells are, never which words are found.
    """
    total = vocabulary.count()
    picked = vocabulary.select("word").where(F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < sample).toPandas()["word"]
    leaf = max(1, cell_words * len(picked) // max(total, 1))
    trees = {}
    for size, words in picked.groupby(picked.str.len()):
        if len(words) > leaf:
            trees[size] = LetterTree(letter_counts(code_points(words.tolist(), size)), leaf)
    work = vocabulary.select("word", "n").mapInArrow(
        _routes(trees), "length int, cell long, home boolean, word string, n long")
    found = work.groupBy("length", "cell").applyInArrow(_near_words, "word string, near long, best string, best_n long")
    first = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("first")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), first) \
        .select("word", "n_near", F.col("first.best").alias("best"), (-F.col("first.less")).alias("best_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms: ``forms`` (``word``, ``form``) as ``word``, ``root``.

    Chains must not be circular.  Each round doubles the steps taken, so their
    number is the logarithm of the longest chain's length.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = staged(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "word-forms")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_groups(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group rare spellings under the frequent word they vary.

    ``words`` has a row per occurrence in column ``word``; other columns are
    ignored.  Words of at least ``min_length`` letters that occur ``min_count``
    times or more are kept.  A word's ``form`` is its most frequent near word
    (see :func:`near_words`; ties: the first in code-point order) if that is at
    least ``ratio`` (over 1) times as frequent, else NULL.  Returns ``word``, ``form``,
    ``root`` (the last form reached by following forms, or the word itself),
    ``n``, ``n_near`` and ``form_n``.  NULL words are left out; an empty table
    gives no rows.
    """
    vocabulary = staged(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= min_count), "vocabulary")
    fits = F.col("best_n") >= ratio * F.col("n")
    formed = staged(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(fits, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("best_n")).alias("form_n")), "near-words")
    roots = last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
