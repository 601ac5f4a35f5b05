"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import matched_once, staged, table
from starmart.operators.components import connected_components

#: Bits after a bucket's key that split a crowded bucket into sub-tries.
SUB_BITS = 8
#: Shingles whose hash bits are counted at a time, which bounds the memory of a very long text.
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 when it has no word.

    A-Z are lower-cased, words are runs without ASCII white space, and a text
    of fewer than ``shingle`` words is one shingle.  A bit is set when it is
    set in over half of the shingles' hashes.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1)[shingle - 1:].tolist() or [len(joined)]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[part], ends[part])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(text: str, shingle: int = 3) -> Column:
    """:func:`fingerprint` of a text column, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))
    return simhash(text)


def bit_orders(max_bits: int) -> list[list[tuple[int, int]]]:
    """Bit orders, as (shift, width) blocks, that lead with two blocks equal in any link.

    The 64 bits form ``max_bits + 2`` blocks.  A link differs in at most
    ``max_bits`` of them, so two are equal, and one of the orders leads with
    those two: there the trie walk starts with its whole error budget unspent.
    """
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(a, b - a) for a, b in zip(edges, edges[1:])]
    return [[blocks[i], blocks[j], *[b for k, b in enumerate(blocks) if k not in (i, j)]]
            for i, j in combinations(range(n), 2)]


def _reordered(fp: Column, order: list[tuple[int, int]]) -> Column:
    out, room = F.lit(0).cast("long"), 64
    for shift, width in order:
        room -= width
        out = out.bitwiseOR(F.shiftleft(F.shiftrightunsigned(fp, shift).bitwiseAND(F.lit((1 << width) - 1)), room))
    return out


def trie_pairs(keys: np.ndarray, a: np.ndarray, b: np.ndarray, depth: np.ndarray, spent: np.ndarray,
               max_bits: int, leaf: int = 4) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted ``keys`` within ``max_bits``, found by walking trie node pairs.

    A node is a range [start, end) of keys with a common prefix of ``depth``
    bits; ``a`` and ``b`` hold the ranges of each pair to start from and
    ``spent`` the bits in which their prefixes differ.  Each step replaces a
    node pair by its children's pairs, adds the bit where they part, and drops
    pairs over budget.  Small pairs are compared key by key.
    """
    while len(a):
        sizes = (a[:, 1] - a[:, 0]) * (b[:, 1] - b[:, 0])
        small = (sizes <= leaf * leaf) | (depth >= 64)
        for part in np.array_split(np.flatnonzero(small), max(1, int(sizes[small].sum()) >> 22)):
            if len(part):
                n, wide = sizes[part], (b[part, 1] - b[part, 0])
                who = np.repeat(np.arange(len(part)), n)
                at = np.arange(len(who)) - np.repeat(np.cumsum(n) - n, n)
                i, j = a[part, 0][who] + at // wide[who], b[part, 0][who] + at % wide[who]
                near = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= max_bits)
                yield i[near], j[near]
        a, b, depth, spent = a[~small], b[~small], depth[~small], spent[~small]
        if not len(a):
            return
        bit = np.uint64(1) << (63 - depth).astype(np.uint64)

        def middle(node):
            """Where the keys with the next bit set begin."""
            return np.searchsorted(keys, (keys[node[:, 0]] & ~(bit | (bit - np.uint64(1)))) | bit)
        ma, mb = (np.clip(middle(x), x[:, 0], x[:, 1]) for x in (a, b))
        same = (a == b).all(axis=1)
        zero_a, one_a = np.column_stack((a[:, 0], ma)), np.column_stack((ma, a[:, 1]))
        zero_b, one_b = np.column_stack((b[:, 0], mb)), np.column_stack((mb, b[:, 1]))
        # A node paired with itself has (0,1) and (1,0) as one pair.
        nexts = [(zero_a, zero_b, 0, True), (one_a, one_b, 0, True), (zero_a, one_b, 1, True), (one_a, zero_b, 1, ~same)]
        parts = []
        for x, y, cost, wanted in nexts:
            keep = (x[:, 1] > x[:, 0]) & (y[:, 1] > y[:, 0]) & (spent + cost <= max_bits) & wanted
            parts.append((x[keep], y[keep], depth[keep] + 1, spent[keep] + cost))
        a, b, depth, spent = (np.concatenate(x) for x in zip(*parts))


class Forest:
    """Union of linked indices: each points to a smaller one of its set."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            i, j = self.up[i], self.up[j]
            apart = i != j
            i, j = np.maximum(i[apart], j[apart]), np.minimum(i[apart], j[apart])
            np.minimum.at(self.up, i, j)
            while (self.up[self.up] != self.up).any():
                self.up = self.up[self.up]


def _links(max_bits: int, key_bits: int):
    """Arrow function: the links among a partition's fingerprints, as one star per linked set.

    Rows hold the bit order, the pair of sub-tries to join (NULL: the bucket
    with itself) and the fingerprint in that bit order and as it was.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        order, pair, keys, fps = (rows.column(c).to_numpy() for c in ("bit_order", "pair", "key", "fp"))
        keys = keys.view(np.uint64)
        at = np.lexsort((keys, pair, order))
        order, pair, keys, fps = order[at], pair[at], keys[at], fps[at]
        forest = Forest(len(keys))
        cuts = np.flatnonzero((order[1:] != order[:-1]) | (pair[1:] != pair[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            own = keys[start:end]
            depth = key_bits if pair[start] < 0 else key_bits + SUB_BITS
            prefix = own >> np.uint64(64 - depth)
            first = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1])))
            a = b = np.column_stack((first, [*first[1:], len(own)]))
            spent = np.zeros(len(a), np.int64)
            if pair[start] >= 0 and pair[start] >> SUB_BITS != pair[start] & ((1 << SUB_BITS) - 1):
                bucket = prefix[first] >> np.uint64(SUB_BITS)
                both = np.flatnonzero(bucket[1:] == bucket[:-1])
                a, b = a[both], a[both + 1]
                spent = np.bitwise_count(prefix[a[:, 0]] ^ prefix[b[:, 0]]).astype(np.int64)
            for i, j in trie_pairs(own, a, b, np.full(len(a), depth), spent, max_bits):
                forest.link(i + start, j + start)
        linked = np.flatnonzero(forest.up != np.arange(len(keys)))
        yield pa.RecordBatch.from_arrays([pa.array(fps[linked]), pa.array(fps[forest.up[linked]])], ["a", "b"])
    return join


def link_fingerprints(fps: DataFrame, max_bits: int = 3, crowded: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints ``fp`` within ``max_bits``.

    Every pair within ``max_bits`` is found, but a set of linked fingerprints
    in one bucket returns a tree, not all of its pairs.  Buckets of over
    ``crowded`` fingerprints are split into the pairs of their sub-tries that
    the error budget allows, each a unit of work of its own.
    """
    orders = bit_orders(max_bits)
    key_bits = min(a[1] + b[1] for a, b, *_ in orders)
    keyed = fps.select("fp", F.posexplode(F.array(*[_reordered(F.col("fp"), o) for o in orders]))) \
        .select("fp", F.col("pos").alias("bit_order"), F.col("col").alias("key"),
                F.shiftrightunsigned("col", 64 - key_bits).alias("bucket"))
    full = keyed.groupBy("bit_order", "bucket").count().where(F.col("count") > crowded) \
        .select("bit_order", "bucket", F.lit(True).alias("full"))
    sub = F.shiftrightunsigned("key", 64 - key_bits - SUB_BITS).bitwiseAND(F.lit((1 << SUB_BITS) - 1))
    flips = F.array(*[F.lit(m).cast("long") for m in range(1 << SUB_BITS) if m.bit_count() <= max_bits])
    pairs = F.transform(flips, lambda m: F.shiftleft(F.least(sub, sub.bitwiseXOR(m)), SUB_BITS)
                        .bitwiseOR(F.greatest(sub, sub.bitwiseXOR(m))))
    work = keyed.join(full, ["bit_order", "bucket"], "left").select(
        "bit_order", "bucket", "key", "fp",
        F.explode(F.when(F.col("full"), pairs).otherwise(F.array(F.lit(-1).cast("long")))).alias("pair"))
    return (work.repartition("bit_order", "bucket", "pair").select("bit_order", "pair", "key", "fp")
            .mapInArrow(_links(max_bits, key_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, carry: Sequence[Column] = ()) -> DataFrame:
    """Fingerprint and linked set of every document.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; linked sets are the components of that graph.  Returns ``doc_id``,
    ``fp`` (signed 64-bit), ``component_id`` (the smallest ``doc_id`` of the
    set) and ``keeper_fp``, the fingerprint of that document, after the columns ``carry``.  Documents
    without a word, NULL texts included, have fingerprint 0.  Rows with equal
    ids are separate documents; a NULL id never names a set unless all are
    NULL.  An empty table gives no rows.
    """
    marked = staged(docs.select("doc_id", *carry, fingerprints("text", shingle).alias("fp")), "fingerprints")
    distinct = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left") \
        .select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    # NULL ids sort last, so that they name a set only when it has no other.
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "fp")).alias("first")
    sets = rooted.groupBy("root").agg(first)
    named = staged(rooted.join(sets, "root").select(
        "fp", F.col("first.first_id").alias("component_id"), F.col("first.fp").alias("keeper_fp")), "near-duplicates")
    return marked.join(named, "fp").select(*marked.columns, "component_id", "keeper_fp")


def hex_digits(fp: str) -> Column:
    """A signed 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` with their fingerprint and near-duplicate set (3-word shingles, 3 bits)."""
    return near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", hex_digits("fp").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, per near-duplicate set.

    Of several texts under that id, the one with the smallest hash stays.
    """
    found = near_duplicates(docs, shingle, max_bits, [F.xxhash64("text").alias("__text")])
    firsts = found.where((F.col("fp") == F.col("keeper_fp")) & F.col("doc_id").eqNullSafe(F.col("component_id")))
    texts = firsts.groupBy("fp", F.col("doc_id").alias("__id"), "__text").agg(F.count("*").alias("__rows"))
    keepers = texts.groupBy("fp", "__id").agg(F.min(F.struct("__text", "__rows")).alias("first")).select("__id", "first.*")
    return matched_once(docs, staged(keepers, "keepers")).select(*docs.columns)
