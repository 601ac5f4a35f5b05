"""Near-duplicate sets equal those of a brute-force comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import simhash

SCHEMA = "doc_id long, text string, source string, fp string"


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_sets(ids, fps, max_bits=3):
    up = list(range(len(ids)))

    def root(i):
        while up[i] != i:
            i = up[i]
        return i
    for i in range(len(ids)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= max_bits:
                a, b = sorted((root(i), root(j)), key=lambda k: ids[k])
                up[b] = a
    return [ids[root(i)] for i in range(len(ids))]


def test_documents_against_brute_force(spark):
    rnd = random.Random(3)
    words = [f"W{i}é" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "two words", "Two  WORDS", "non breaking space"]
    for _ in range(12):
        base = [rnd.choice(words) for _ in range(300)]
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            copy[rnd.randrange(300)] = rnd.choice(words)
            texts.append("\n".join(copy))
    texts.append("long " * 300_000)
    ids = rnd.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in zip(ids, texts)], SCHEMA)
    got = {r.doc_id: (r.fp, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    fps = [_plain_fingerprint(t) for t in texts]
    sets = _plain_sets(ids, fps)
    assert got == {i: (int(np.uint64(f).view(np.int64)), c) for i, f, c in zip(ids, fps, sets)}
    assert len(set(sets)) < len(ids) - 8
    kept = simhash.keep_one(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(sets))
    assert kept.columns == docs.columns


@pytest.mark.parametrize("crowded", [4096, 40])
def test_links_of_clustered_fingerprints(spark, crowded):
    """Crowded buckets, split or not, lose no link."""
    rnd = random.Random(crowded)
    fps = set()
    for _ in range(5):
        centre = rnd.getrandbits(64)
        for _ in range(200):
            fps.add(centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))))
    fps = sorted(fps)
    rows = spark.createDataFrame([(int(np.uint64(f).view(np.int64)),) for f in fps], "fp long")
    links = simhash.link_fingerprints(rows, 3, crowded).collect()
    signed = {int(np.uint64(f).view(np.int64)): f for f in fps}
    up = {f: f for f in fps}

    def root(f):
        while up[f] != f:
            f = up[f]
        return f
    for r in links:
        up[root(signed[r.a])] = root(signed[r.b])
    want = _plain_sets(fps, fps)
    got = [root(f) for f in fps]
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one(empty).count() == 0
    rows = [(1, "a b c d", "x", ""), (1, "a b c d", "x", ""), (None, "a b c d", "x", ""), (None, "other words here", "y", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(str(r.component_id) for r in simhash.near_duplicates(docs).collect()) == ["1", "1", "1", "None"]
    assert sorted(str(r.doc_id) for r in simhash.keep_one(docs).collect()) == ["1", "None"]
    assert simhash.near_duplicates(docs).select(simhash.hex_digits("fp").alias("h")).where(
        F.length("h") != 16).count() == 0
