"""Encoding equals the tokenizer library's, and decoding gives the text back."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
import tiktoken

from reelstats.llm import byte_bpe

# How the vocabulary's texts are split, as published with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})


def ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


def check(spark, texts, library, ranks_path):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert ids(row) == library.encode_ordinary(text), text[:80]
        assert row.n_tokens == len(ids(row))
        assert bytes(row.decoded) == text.encode()
        sizes = [len(token) for token in library.decode_tokens_bytes(ids(row))]
        assert np.frombuffer(row.token_starts, "<u4").tolist() == list(itertools.accumulate(sizes, initial=0))[:-1]


def test_odd_texts(spark, library, ranks_path):
    check(spark, [None, "", " ", "\n", "  \n x", "a  b", "it's 'they'll''ve 'r 'l '", "x \u0085y", "\0a\0", "<|endoftext|>",
                  "日本語 ١٢٣ ½", "ends in blanks  ", "ends in 'r", "🙂" * 40, "a" * 30_000, " " * 5_000 + "b",
                  "word and number 12 " * 20_000], library, ranks_path)


def test_random_texts(spark, library, ranks_path):
    # Every mixture of the characters that decide where pieces begin.
    letters = random.Random(5)
    check(spark, ["".join(letters.choices("stmdrvle''  \n\taZé7!😀", k=letters.randint(0, 16))) for _ in range(20_000)],
          library, ranks_path)


def test_blocks_do_not_change_the_pieces(monkeypatch):
    kinds = byte_bpe.character_kinds()
    texts = ["we'll  see\n\n 'tis", "", "'re 12ab !? ", "é" * 9]
    whole = byte_bpe.piece_bounds(texts, kinds)
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(byte_bpe, "BLOCK", size)
        for part, all_at_once in zip(byte_bpe.piece_bounds(texts, kinds), whole):
            assert part.tolist() == all_at_once.tolist()


def test_columns_of_the_same_name_are_replaced_and_empty_tables_work(spark, ranks_path):
    docs = spark.createDataFrame([("hello", "x", 5)], "text string, TOKEN_IDS string, decoded int")
    row = byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).first()
    assert bytes(row.decoded) == b"hello"
    none = byte_bpe.decode(byte_bpe.encode(docs.limit(0), ranks_path), ranks_path)
    assert none.count() == 0 and "n_tokens" in none.columns
