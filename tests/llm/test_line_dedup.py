"""Widespread lines go from all documents but the first, against a plain count."""

import random
from collections import defaultdict

from starmart.llm.line_dedup import remove_widespread_lines

SCHEMA = "doc_id long, source string, text string, lines_removed string, n_chars long"


def test_against_plain_count(spark):
    rnd = random.Random(5)
    docs = []
    for i in range(300):
        lines = [f"own line {i} {k}" for k in range(rnd.randint(0, 3))]
        # shared line k is spread over about k sites
        lines += [rnd.choice(["", " "]) + f"shared {k}" for k in range(1, 40) if rnd.random() < 0.3 and i % 40 < k]
        rnd.shuffle(lines)
        docs.append((i, f"site{i % 40}" if i % 40 else None, "\n".join([*lines, "", " tail "]), "clash", 0))
    sites, first = defaultdict(set), {}
    for i, site, text, *_ in docs:
        for line in {x.strip() for x in text.split("\n")} - {""}:
            sites[line].add(site)
            first.setdefault(line, i)
    want = {i: "\n".join(x for x in text.split("\n") if not x.strip() or len(sites[x.strip()]) < 10 or first[x.strip()] == i)
            for i, _, text, *_ in docs}
    out = remove_widespread_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in out} == want
    assert all(r.n_chars == len(r.text) for r in out)
    assert sum(r.lines_removed for r in out) > 300


def test_odd_rows(spark):
    assert remove_widespread_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(i % 2, f"s{i}", "same\nline", "", 0) for i in range(24)]
    rows += [(None, "s1", "same", "", None), (30, None, None, None, None), (31, "s", "", "", 0),
             (32, "s", "x" * 200_000 + "\n" * 100_000 + "same", "", 0)]
    out = remove_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    text = {r.doc_id: r.text for r in out}
    assert text[0] == "same\nline" and text[1] == "" and text[None] == "" and text[30] is None and text[31] == ""
    assert len(text[32]) == 299_999


def test_long_lines_need_fewer_sites(spark):
    passage = " ".join(f"word{k}" for k in range(90))
    spread = {passage: 5, "Released under the MIT License.": 9, "本作品采用知识共享署名许可协议": 5, "one site too few here": 4, "only four words here": 9}
    rows = [(100 * k + i, f"site{i % n}", f"{line}\nown {k} {i}", "", 0) for k, (line, n) in enumerate(spread.items()) for i in range(20)]
    out = remove_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    left = {line: sum(line in r.text.split("\n") for r in out) for line in spread}
    assert list(left.values()) == [1, 1, 1, 20, 20]
