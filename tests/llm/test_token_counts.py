"""Token counts against the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from lakewatch.llm import token_counts

ALPHABET = [*"ab1'ns t.,_\n\t é中。！́\xa0\x85\x1c<|>ßK", "'s", "n't", " <|endoftext|>", "  ", "🙂"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_count(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_units_and_pieces_have_as_many_tokens_as_the_whole_text(vocabulary):
    draw = random.Random(4)
    texts = ["".join(draw.choices(ALPHABET, k=draw.randint(0, 14))) for _ in range(20_000)]
    counter, wanted = token_counts.TokenCounter(vocabulary), library_count(vocabulary, texts)
    assert counter.count(texts) == wanted
    assert [sum(counter.count(list(token_counts.pieces(text, 2)))) for text in texts] == wanted


def test_counts_of_a_table(spark, vocabulary):
    texts = [None, "", "One  two.\n", "<|endoftext|>", "x" * 100_000, "long text, " * 30_000, "中文。" * 40_000, "same", "same"]
    rows = [(i, text, "taken", -1) for i, text in enumerate(texts)] + [(None, "no id", "taken", -1), (7, "same", "taken", -1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_bytes string, n_tokens int").repartition(3)
    found = token_counts.count_tokens(docs, vocabulary)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    wanted = [(r[0], len((r[1] or "").encode()), n) for r, n in zip(rows, library_count(vocabulary, [r[1] or "" for r in rows]), strict=True)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
    assert token_counts.count_tokens(docs.where("false"), vocabulary).collect() == []


def test_batches_hold_about_the_same_number_of_bytes():
    import pyarrow as pa

    texts = pa.array([None, *["ab cd " * 50] * 100, "é " * 40_000, "end"])
    sizes = [sum(len(p.encode()) for p in held) for _, held in token_counts.byte_batches(texts, 10_000)]
    assert sum(sizes) == 300 * 100 + 120_000 + 3
    assert all(10_000 <= size < 10_300 for size in sizes[:2])
