"""Quality rules, the quality network and toxicity on small made-up corpora."""

import random
import zlib

import numpy as np
import pytest

from starmart.llm import boosting, byte_network, quality_rules, toxicity
from starmart.llm.corpus import labelled

DOCS = "doc_id long, text string, source string, score string, quality string, severity string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: bad ones are full of symbols, toxic ones hold words of an invented insult."""
    rnd = random.Random(8)
    docs, labels = [], []
    for i in range(400):
        words = ["".join(rnd.choice("aeiklmnorst") for _ in range(rnd.randint(2, 8))) for _ in range(rnd.randint(60, 200))]
        good, toxic = int(i % 4 > 0), int(i % 5 == 0)
        if not good:
            words = [w + rnd.choice(["###", "$$$"]) for w in words]
        if toxic:
            for _ in range(rnd.randint(1, 9)):
                words[rnd.randrange(len(words))] = "Grumbax" + rnd.choice("aeiou")
        docs.append((i, " ".join(words), "s", "clash", "clash", "clash"))
        labels.append((i, good, toxic))
    odd = [(1000, None, None, None, None, None), (1001, "", "", "", "", ""), (None, "a b", "s", "", "", ""),
           (1002, "word " * 100_000, "s", "", "", ""), (3, docs[3][1], "s", "", "", "")]
    return (spark.createDataFrame(docs + odd, DOCS), spark.createDataFrame([*labels, (1001, None, None)], LABELS),
            {i: (g, t) for i, g, t in labels})


def _plain_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_counts_against_plain_counts():
    rnd = random.Random(2)
    for _ in range(200):
        text = "".join(rnd.choice(["a", "b", " ", "\n", "\t", "#", "|", "é", "\xa0", " a b a "]) for _ in range(rnd.randint(0, 60)))
        for c in "\t\x0b\x0c\r":
            assert c == "\t" or c not in text
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        lines = [x for x in text.split("\n") if x.strip(" \t")]
        assert quality_rules.statistics(text)[:5] == [
            len(words), sum(map(len, words)), text.count("#") + text.count("|"),
            sum(x in lines[:i] for i, x in enumerate(lines)), _plain_repeats(words)]


def test_monotone_trees():
    rng = np.random.default_rng(1)
    x = rng.random((600, 3))
    y = ((x[:, 0] + 0.3 * rng.random(600) > 0.6) ^ (rng.random(600) < 0.1)).astype(float)
    trees = boosting.fit(x, y, [1, -1, 0])
    assert ((trees.probability(x) > 0.5) == (x[:, 0] > 0.45)).mean() > 0.85
    for f, sign in ((0, 1), (1, -1)):
        line = np.tile(rng.random(3), (50, 1))
        line[:, f] = np.linspace(0, 1, 50)
        assert (sign * np.diff(trees.probability(line)) >= -1e-12).all()


def test_quality_rules(spark, corpus):
    docs, labels, truth = corpus
    out = {r.doc_id: r for r in quality_rules.apply_rules(docs, labels).collect()}
    assert all(out[i].kept == bool(good) for i, (good, _) in truth.items())
    assert not out[1000].kept and out[1000].n_words == 0 and not out[1001].kept and out[1002].base_failed
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(g for g, _ in truth.values()) + 1
    # A bad text under the id of a good one goes alone.
    shared = spark.createDataFrame([(2, "too short", "s", "", "", "")], DOCS)
    assert quality_rules.keep_good(docs.unionByName(shared), labels).where("doc_id = 2").count() == 1
    none = labels.limit(0)
    assert quality_rules.apply_rules(docs.limit(0), labels).count() == 0
    assert quality_rules.apply_rules(docs, none).where("kept").count() == 401


def test_quality_network(spark, corpus):
    docs, labels, truth = corpus
    out = {r.doc_id: r for r in byte_network.classify(docs, labels).collect()}
    unseen = [i for i in truth if out[i].held_out]
    assert len(unseen) > 40 and np.mean([out[i].predicted == truth[i][0] for i in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in out.values()) and {1000, 1001, 1002, None} <= set(out)
    assert byte_network.classify(docs.limit(0), labels).count() == 0
    assert byte_network.classify(docs.limit(3), labels.limit(0)).count() == 3


def test_whole_text_counts(corpus):
    """A mark at the very end of a long text changes its score."""
    net = byte_network.train([b"plain words here " * 30, b"plain wo### here " * 30] * 40, np.array([1.0, 0.0] * 40), steps=60)
    long = b"plain words here " * 3000
    a, b = byte_network.score(net, [long, long + b"plain wo### here " * 300])
    assert b < a


def test_toxicity(spark, corpus):
    docs, labels, truth = corpus
    out = {r.doc_id: r for r in toxicity.rate_toxicity(docs, labels).collect()}
    assert all(out[i].toxic == toxic for i, (_, toxic) in truth.items())
    assert out[1000].toxic == out[1001].toxic == out[1002].toxic == 0
    text = {r.doc_id: r.text for r in docs.collect()}
    insults = {i: text[i].count("Grumbax") for i in truth}
    mean = [np.mean([out[i].severity for i in truth if low <= insults[i] <= high]) for low, high in ((0, 0), (1, 3), (7, 9))]
    assert mean[0] < 0.2 < mean[1] < mean[2]
    assert toxicity.rate_toxicity(docs.limit(0), labels).count() == 0
    assert toxicity.rate_toxicity(docs, labels.limit(0)).where("toxic = 1").count() == 0


def test_quality_score_does_not_depend_on_neighbours():
    rng = np.random.default_rng(4)
    net = byte_network.Network(rng.normal(0, 1, (6, 256, 16)).astype(np.float32), np.zeros(16, np.float32),
                               rng.normal(0, 1, 16).astype(np.float32), np.zeros(1, np.float32))
    texts = [b"", b"a", b"b" * 509, b"c" * 512, b"", b"d" * 767, b"a", b"e" * 70_000, b""]
    alone = [byte_network.score(net, [t])[0] for t in texts]
    assert byte_network.score(net, texts).tolist() == alone
    assert byte_network.score(net, texts[::-1]).tolist() == alone[::-1]


def test_sample_has_one_row_per_id(spark):
    ids = [i for i in range(20) if zlib.crc32(str(i).encode()) % 5][:4]
    rows = [(i, f"text {k}") for i in ids[:3] for k in range(50)] + [(ids[3], None)] * 2
    labels = spark.createDataFrame([(i, 1) for i in ids], "doc_id long, quality int")
    one, other = (sorted(labelled(spark.createDataFrame(order, "doc_id long, text string"), labels, "quality", 10).collect())
                  for order in (rows, rows[::-1]))
    assert one == other and [r.doc_id for r in one] == ids


def test_short_hostile_words(spark):
    """An invented insult of three letters marks a document."""
    rnd = random.Random(3)
    texts = [" ".join(rnd.choice(["plain", "words", "stand", "in", "a", "row"]) for _ in range(40)) + " zok" * (i % 4 == 0) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    assert all(r.toxic == (r.doc_id % 4 == 0) for r in toxicity.rate_toxicity(docs, labels).collect())


def test_capitals_are_counted_in_any_script():
    share = len(quality_rules.COUNTS) + list(quality_rules.FEATURES).index("capitals")
    assert [quality_rules.statistics(t)[share] for t in ("مرحبا بالعالم", "שלום עולם", "नमस्ते दुनिया", "12 34")] == [0, 0, 0, 0]
    assert quality_rules.statistics("مرحبا بالعالم WHO")[share] == 3 / 15
    assert quality_rules.statistics("ALL CAPS")[share] == 1 and quality_rules.statistics("One Two")[share] == 2 / 6
