"""Packed sequences hold every token once, without gaps, and near the source mixture."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starmart.llm import packing, tokens

SCHEMA = "doc_id long, source string, text string, start string"


def _check(docs, pieces, window):
    library = Tokenizer.from_file(tokens.default_tokenizer())
    ids = {d[0]: np.array([*library.encode(d[2] or "", add_special_tokens=False).ids, 1], "<u4") for d in docs}
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length]) and p.length > 0
        assert p.doc_tokens == len(ids[p.doc_id])
        of_doc[p.doc_id].append((p.start, p.length))
        of_sequence[p.sequence_id].append((p.offset, p.length, p.doc_id))
    for i, x in ids.items():
        assert _end(of_doc[i]) == len(x)
    ends = [_end(of_sequence[s]) for s in range(len(of_sequence))]
    assert ends[:-1] == [window] * (len(ends) - 1) and 0 < ends[-1] <= window
    return of_sequence


def _end(spans):
    """End of spans that follow each other without gaps."""
    at = 0
    for start, length, *_ in sorted(spans):
        assert start == at
        at += length
    return at


def test_every_token_once_and_mixed(spark):
    docs = [(i, ["a", "a", "a", "b", None][i % 5], f"word{i} and some more text " * (i % 90), "clash") for i in range(800)]
    docs.append((800, "b", "long text " * 60_000, ""))
    rows = packing.packed_pieces(spark.createDataFrame(docs, SCHEMA), window=2048).collect()
    sequences = _check(docs, rows, 2048)
    source = {d[0]: d[1] for d in docs}
    total, size = defaultdict(int), 0
    for r in rows:
        total[source[r.doc_id]] += r.length
        size += r.length
    # Over any run of sequences each source keeps its share, but for a packet and a grant.
    seen = defaultdict(int)
    for s in range(len(sequences) - 1):
        for _, length, doc in sequences[s]:
            seen[source[doc]] += length
        for k, n in total.items():
            assert abs(seen[k] - (s + 1) * 2048 * n / size) <= 512 + 2 * 2048


def test_odd_rows(spark):
    assert packing.packed_pieces(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = [(1, None, None, ""), (2, "x", "", None), (3, "x", "a b", None)]
    _check(docs, packing.packed_pieces(spark.createDataFrame(docs, SCHEMA)).collect(), 2048)
    twice = [(1, "x", "a b", None)] * 2 + [(None, "x", "a b", None)]
    assert packing.packed_pieces(spark.createDataFrame(twice, SCHEMA)).count() == 3
    weighted = packing.pack(spark.createDataFrame(docs, SCHEMA), weights={None: 1, "x": 3})[1]
    assert weighted.count() == 3


def test_given_weights_set_the_proportions(spark):
    """Sequences hold sources 3 to 1 while both last; a source of weight 0, or without one, follows."""
    docs = spark.createDataFrame([(i, "abcd"[i % 4], "some words of text " * 60, "") for i in range(400)], SCHEMA)
    pieces = packing.pack(docs, window=2048, weights={"a": 3, "b": 1, "c": 0})
    rows = pieces[1].join(pieces[0].select("row_id", "source", "n"), "row_id").collect()
    assert sum(r.length for r in rows) == sum({r.row_id: r.n for r in rows}.values())
    tokens_of = defaultdict(int)
    for r in rows:
        if r.sequence_id < 10:
            tokens_of[r.source] += r.length
    assert abs(tokens_of["a"] - 3 * tokens_of["b"]) <= 3 * 512 + 2048
    assert tokens_of["c"] + tokens_of["d"] <= 4 * 512
