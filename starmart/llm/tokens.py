"""Token counts of a byte-level BPE tokenizer, compiled to a transducer that runs over text chunks."""

from __future__ import annotations

import json
import math
import os
import re
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import table

#: The split pattern of byte-level BPE: no merge crosses the pieces that it gives.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
PIECE = regex.compile(SPLIT)
#: Words are pieces in a row with no white space but one space before them; other white space stands alone.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Before white space that follows something else a piece always ends, whatever came before.
BREAK = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
LAST_BREAK = regex.compile(r"(?r)(?<=\P{White_Space})(?=\p{White_Space})")
#: Characters in a chunk.
CHUNK = 1 << 16
#: What a task keeps before it starts afresh: counts of words up to a length, and transitions between tokens.
WORDS, WORD_LENGTH, TRANSITIONS = 1 << 19, 64, 1 << 18


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Merges:
    """Byte-pair merges as a finite-state transducer: a state is the last token, a transition reads and emits the next.

    Two tokens may follow each other when no merge joins their facing ends.
    Byte-pair encoding is the one way through a piece in which all neighbours
    may, so what leads to a place in a piece never depends on what comes after.
    """

    def __init__(self, ids: dict[bytes, int], pairs: dict[tuple[int, int], int]):
        self.pairs = pairs
        self.halves = {token: pair for pair, token in pairs.items()}
        # A token that earlier merges always tear apart is never emitted.
        self.ids = {text: i for text, i in ids.items() if i not in self.halves or self.apart(*self.halves[i], i)}
        # Lengths of the tokens that a text can begin with, longest first, by its first three bytes.
        sizes: dict[bytes, set[int]] = {}
        for text in self.ids:
            sizes.setdefault(text[:3], {1, 2}).add(len(text))
        self.sizes = {start: sorted(found, reverse=True) for start, found in sizes.items()}
        self.follows: dict[tuple[int, int], bool] = {}

    def apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge earlier than ``before`` joins the facing ends of two tokens.

        A part at the edge of a token waits for a partner until the merge that
        takes it into the next larger part.  At equal rank the leftmost goes first.
        """
        a, a_until = left, before
        while True:
            b, b_until = right, before
            while True:
                merged = self.pairs.get((a, b), before)
                if merged < a_until and merged <= b_until and merged != before:
                    return False
                if b not in self.halves:
                    break
                b, b_until = self.halves[b][0], b
            if a not in self.halves:
                return True
            a, a_until = self.halves[a][1], a

    def may_follow(self, last: int, token: int) -> bool:
        """Whether there is a transition from ``last`` that emits ``token``; compiled when first asked for."""
        pair = last, token
        known = self.follows.get(pair)
        if known is None:
            if len(self.follows) >= TRANSITIONS:
                self.follows.clear()
            self.follows[pair] = known = self.apart(last, token)
        return known

    def count(self, piece: bytes) -> int:
        """Tokens emitted while reading ``piece``, longest first; a place that leads nowhere is tried once."""
        at, starts, tokens, dead = 0, [], [], set()
        ids, sizes, whole = self.ids, self.sizes, len(piece)
        while at < whole:
            for size in sizes.get(piece[at:at + 3], (2, 1)):
                end = at + size
                if end > whole or end in dead:
                    continue
                token = ids.get(piece[at:end])
                if token is not None and (not tokens or self.may_follow(tokens[-1], token)):
                    starts.append(at)
                    tokens.append(token)
                    at = end
                    break
            else:
                dead.add(at)
                at = starts.pop()
                tokens.pop()
        return len(tokens)


class Words(dict):
    """Tokens emitted for a whole word: its transitions in one, composed when it is first read."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges

    def __missing__(self, word: str) -> int:
        n = sum(self.merges.count(piece.encode()) for piece in PIECE.findall(word))
        if len(word) <= WORD_LENGTH:
            if len(self) >= WORDS:
                self.clear()
            self[word] = n
        return n


class Transducer:
    """A byte-level BPE tokenizer file, compiled to transitions that emit numbers of tokens.

    The file's vocabulary must number tokens in the order of their merges, as
    byte-level BPE does; ids then serve as ranks.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        merged = [vocab["".join(m)] for m in merges]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{path} is not a byte-level BPE vocabulary in merge order")
        self.added_ids = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(self.added_ids, key=len, reverse=True)
        self.added = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        # Bytes that don't print stand in the file as the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        of_char = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(of_char[c] for c in token): i for token, i in vocab.items() if token not in self.added_ids}
        self.engine = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words = Words(Merges(ranks, {(vocab[a], vocab[b]): i for (a, b), i in zip(merges, merged)}))

    def segments(self, text: str) -> list[str]:
        """``text`` cut at added tokens: plain segments at even places, added tokens at odd ones."""
        return self.added.split(text) if self.added else [text]


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The worker process's transducer for the tokenizer file at ``path``."""
    return Transducer(path)


class Span(NamedTuple):
    """State map of a chunk: what it emits, for any state before it.

    ``head`` ends the piece that was open before the chunk, ``tail`` begins
    the one open after it, ``count`` is what lies between.  A chunk without a
    sure break is all ``head`` and has no ``tail``.
    """
    head: str
    count: int = 0
    tail: str | None = None


def span(chunk: str, compiled: Transducer) -> Span:
    """The state map of one chunk."""
    first = BREAK.search(chunk)
    if first is None:
        return Span(chunk)
    last = LAST_BREAK.search(chunk).start()
    return Span(chunk[:first.start()], emitted(chunk[first.start():last], compiled), chunk[last:])


def emitted(text: str, compiled: Transducer) -> int:
    """Tokens emitted while reading ``text`` from a break to a break."""
    return sum(map(compiled.words.__getitem__, WORD.findall(text)))


def compose(left: Span, right: Span, compiled: Transducer) -> Span:
    """The state map of two neighbouring chunks; associative."""
    if left.tail is None:
        return right._replace(head=left.head + right.head)
    if right.tail is None:
        return left._replace(tail=left.tail + right.head)
    between = span(left.tail + right.head, compiled)
    inner = emitted(between.head, compiled) + between.count + emitted(between.tail or "", compiled)
    return Span(left.head, left.count + inner + right.count, right.tail)


def scan(spans: list[Span], compiled: Transducer) -> Span:
    """All state maps composed, in pairs and pairs of pairs."""
    while len(spans) > 1:
        spans = [reduce(lambda a, b: compose(a, b, compiled), spans[i:i + 2]) for i in range(0, len(spans), 2)]
    return spans[0]


def count_tokens(text: str | None, compiled: Transducer, chunk: int = CHUNK) -> int:
    """Number of tokens of a whole text; 0 for NULL."""
    total = 0
    for i, segment in enumerate(compiled.segments(text or "")):
        if i % 2:
            total += 1
        elif segment:
            whole = scan([span(segment[at:at + chunk], compiled) for at in range(0, len(segment), chunk)], compiled)
            total += emitted(whole.head, compiled) + whole.count + emitted(whole.tail or "", compiled)
    return total


def token_ids(text: str | None, compiled: Transducer) -> np.ndarray:
    """The token ids of a whole text, in order, as little-endian 32-bit numbers; none for NULL."""
    parts = [np.array([compiled.added_ids[s]], "<u4") if i % 2 else compiled.engine.encode_to_numpy(s, disallowed_special=())
             for i, s in enumerate(compiled.segments(text or ""))]
    return np.concatenate(parts).astype("<u4")


def n_tokens(text: str, tokenizer: str) -> Column:
    """:func:`count_tokens` of a text column with the tokenizer file at the path ``tokenizer``."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        compiled = transducer(tokenizer)
        return pd.Series([count_tokens(t, compiled) for t in texts], dtype="int64")
    return count(text)


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether the tokens exceed ``limit``.

    Counts equal those of the tokenizers library without begin, end or padding
    tokens.  NULL and empty texts have 0 bytes and 0 tokens.  Repeated rows are
    counted each; an empty table gives no rows.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          n_tokens("text", tokenizer or default_tokenizer()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every text in ``documents``; over the limit above 1024 tokens."""
    return token_counts(table(spark, folder, "documents"))
