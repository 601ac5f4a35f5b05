"""Token counts and ids equal those of the tokenizers library, whole or in chunks."""

import random

import pytest
from tokenizers import Tokenizer

from starmart.llm import tokens

TEXTS = [None, "", " ", "  a", "a  ", "x<|endoftext|> y<|endoftext|>", "a b\n\nc", " " * 5000 + "a", "z" * 20_000,
         "\n" * 5000, "word  two\t" * 3000, "word two " * 20_000, "\xa0 a b", "é don't I'll 12 ½!? " * 500,
         "日本語 текст 😀👍🏽"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.default_tokenizer())


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_whole_texts(library):
    compiled = tokens.transducer(tokens.default_tokenizer())
    for text in TEXTS:
        assert tokens.token_ids(text, compiled).tolist() == _ids(library, text)
        assert tokens.count_tokens(text, compiled) == len(_ids(library, text))


def test_chunks_compose(library):
    compiled = tokens.transducer(tokens.default_tokenizer())
    rnd = random.Random(2)
    texts = ["".join(rnd.choice(["a", "b ", " ", "\n", "'s", "12", "é", "!", "<|endoftext|>"]) for _ in range(80))
             for _ in range(60)]
    for text in texts:
        for chunk in (1, 2, 3, 10, 50):
            assert tokens.count_tokens(text, compiled, chunk) == len(_ids(library, text))


def test_transitions_follow_the_merges(library):
    """Made-up letter rows of every density, so that merges compete and overlap."""
    compiled = tokens.transducer(tokens.default_tokenizer())
    rnd = random.Random(4)
    letters = "etaoinshrdlucmfwypvbgkqjxz"
    texts = ["".join(rnd.choice(letters[:rnd.choice((1, 2, 5, 26))]) for _ in range(rnd.randint(1, 60))) for _ in range(3000)]
    texts += ["aaab" * 999, "0" * 3333, "\x1c \x85\u200b\u180e \u3000a", "\n" * 777 + " x", "it's 's 'S'll\t'd"]
    for text in texts:
        assert tokens.count_tokens(text, compiled) == len(_ids(library, text))


def test_documents(spark, library):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(0, None, None), (None, "word", None)]
    out = tokens.token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")).collect()
    assert len(out) == len(rows)
    for r, (i, text, _) in zip(sorted(out, key=lambda r: (r.doc_id is None, r.doc_id)), sorted(rows, key=lambda r: (r[0] is None, r[0]))):
        n = len(_ids(library, text))
        assert (r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) == (i, len((text or "").encode()), n, n > 1024)
    assert tokens.token_counts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
