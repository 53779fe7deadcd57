"""Token counts against the tokenizer itself on whole texts."""

import os
import random

import pytest
from firmtrace.llm.tokens import spliced_count, token_counts
from tokenizers import Tokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the tests: text that is awkward to cut.
ODD = ["", " ", "  two  blanks \n next", "a\n b\t c\r\n  d ", "x" * 3000, "<|endoftext|> a<|endoftext|>b <|endof text|>",
       "don't we'll 'S !'s", "naïve 中文字 日本語 ½ ²     x", "\0 nul \0", "é" * 500 + " end", " \x1c x \x85 y 　 z",
       " ".join(["word"] * 400), "12345 67 8,9" * 90, "\n" * 700 + "z", " " * 700 + "z"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def whole(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library(spark, tokenizer):
    texts = [*ODD, None, *ODD[:3]]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7)],
                                 "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in token_counts(docs, FILE, max_tokens=100, chunk_chars=600, overlap_chars=80).collect()}
    for i, text in enumerate(texts):
        n = whole(tokenizer, text)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 100), text
    assert got[None].n_tokens == 2
    assert token_counts(docs.limit(0), FILE).count() == 0


def test_splicing_random_texts(tokenizer):
    draw = random.Random(5)
    alphabet = ["a", "the", " ", " ", "\n", "'s", "!", "7", "ß", "<|endoftext|>", "qqqqqqqqqqqqqqqqqqqqqqqqqqqqqq"]
    for _ in range(150):
        text = "".join(draw.choices(alphabet, k=draw.randrange(900)))
        assert spliced_count(tokenizer, text, 150, 70) == whole(tokenizer, text), text
