"""Token counts of whole texts: batches are encoded in Arrow functions that return lengths only.

Encoding batches hold about the same number of bytes, however long the texts are. A long text is
split where no token can cross, so its pieces have as many tokens as the whole, and a task never
holds the encoding of more than one batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 16  # a text is cut at the first safe boundary after so many characters
KNOWN_CHARS = 1 << 23  # words whose counts a task remembers, by their summed length

# Byte-level vocabularies end a token at a letter or digit that white space or a full stop of a
# script without spaces follows, whatever stands around them.
_SAFE = re.compile(r"[^\W_](?=[ \n。、，！？])")

# White space, then signs, then letters or digits: no token crosses from one such unit to the next.
_UNITS = re.compile(r"\s*[^\w\s]*\w*")
_UNITS_WITH_UNDERSCORES = re.compile(r"\s*(?:[^\w\s]|_)*[^\W_]*")
_WHOLE = re.compile(r"<\||[\x1c-\x1f]")  # special tokens, and controls that only Python counts as space


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Parts of ``text`` of at least ``size`` characters whose token counts add up to its own."""
    start = 0
    while cut := _SAFE.search(text, start + size - 1):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def byte_batches(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of ``texts`` in batches of about ``limit`` bytes, each with the row it belongs to."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text.as_py() or ""):
            rows.append(row)
            held.append(piece)
            size += len(piece) if piece.isascii() else len(piece.encode())
            if size >= limit:
                yield rows, held
                rows, held, size = [], [], 0
    if held:
        yield rows, held


class TokenCounter:
    """Numbers of tokens of texts; each distinct unit of a batch is encoded once and remembered."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        self.chars = 0

    @staticmethod
    def units(text: str) -> list[str]:
        if _WHOLE.search(text):
            return [text]
        return (_UNITS_WITH_UNDERSCORES if "_" in text else _UNITS).findall(text)

    def count(self, texts: list[str]) -> list[int]:
        units = [self.units(text) for text in texts]
        if self.chars > KNOWN_CHARS:
            self.known, self.chars = {}, 0
        fresh = list(set().union(*units).difference(self.known))
        encoded = self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)
        self.known.update(zip(fresh, map(len, encoded), strict=True))
        self.chars += sum(map(len, fresh))
        return [sum(map(self.known.__getitem__, own)) for own in units]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Bytes and tokens of every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, as
    ``Tokenizer.encode(text, add_special_tokens=False)`` gives them without truncation or padding;
    a special token's string inside a text counts as that token. A null text is an empty one, with
    0 of both; repeated rows are counted once each; an empty table gives no rows.
    ``tokenizer_file`` holds a byte-level vocabulary and must be readable on every worker.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        counter = TokenCounter(tokenizer_file)
        for batch in batches:
            tokens = np.zeros(len(batch), dtype=np.int64)
            for rows, held in byte_batches(batch["text"]):
                np.add.at(tokens, rows, counter.count(held))
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], size, pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"])

    ids = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    return ids.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
