"""Harmonic packing of tokenised documents into training sequences.

Piece lengths fall into reciprocal-capacity classes: class j takes lengths of up to ``capacity // j``
and puts exactly j pieces into each of its sequences. Documents are cut so that nearly all pieces
have the full length of their class, which leaves almost no padding. Every task packs its own rows
with one open sequence per class and no shuffle, so workers never wait for each other.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SMALL = 64  # shorter than capacity / SMALL: such pieces share one class, filled until full
CACHED_WORDS = 600_000

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]

# Lower-casing and byte spelling of these letters need none of the tokenizer's normalisation.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-Þß-öø-ÿ]+")
_MARKED = re.compile(r"([A-Za-zÀ-ÖØ-Þß-öø-ÿ]+)([!-/:-@\[-`{-~]+)")  # a run of closing marks is a word of its own
_WHOLE = re.compile(r"<\||[\x1c-\x1f]")  # special tokens, and controls that only Python counts as space


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell a byte without a printable Latin-1 character as one past 255."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer(dict):
    """Token ids of whole texts under a vocabulary that drops white space.

    Words are then tokenised alone, so each distinct word is looked up once and kept. Results equal
    ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def _whole(self, text: str) -> bytes:
        return _little_endian(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        """Ids of a word that is not known yet."""
        if marked := _MARKED.fullmatch(word):
            ids = self[marked[1]] + self[marked[2]]
        elif _PLAIN.fullmatch(word):
            spelled = word.lower()
            if not spelled.isascii():
                spelled = spelled.encode().decode("latin-1").translate(self.letters)
            ids = _little_endian([t.id for t in self.model.tokenize(spelled)])
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit token ids."""
        if _WHOLE.search(text):
            return self._whole(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def _little_endian(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class Packer:
    """Sequences of one task. Rows are (doc_id, start, ids, doc_tokens) pieces with their place."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, crc32(ids), tokens, self.next, offset))
            offset += n
        self.next += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        start, tokens = 0, len(ids) // 4
        while start < tokens:
            rest = tokens - start
            kind = max(1, -(-self.capacity // rest))  # the longest class length that fits in the rest
            length = self.capacity // kind if kind <= SMALL else rest
            piece = (doc_id, start, ids[4 * start : 4 * (start + length)], tokens)
            start += length
            if kind > SMALL:
                held = self.open.setdefault(0, [])
                if sum(len(p[2]) for p in held) // 4 + length > self.capacity:
                    self._close(self.open.pop(0))
                self.open.setdefault(0, []).append(piece)
                continue
            self.open.setdefault(kind, []).append(piece)
            if len(self.open[kind]) == kind:
                self._close(self.open.pop(kind))

    def finish(self) -> None:
        """Join what the open sequences hold, cut at full sequences and then at powers of two."""
        pieces = [p for kind in sorted(self.open) for p in self.open[kind]]
        self.open.clear()
        left = sum(len(p[2]) for p in pieces) // 4
        while left:
            room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            taken = []
            while room:
                doc_id, start, ids, tokens = pieces.pop(0)
                n = min(room, len(ids) // 4)
                taken.append((doc_id, start, ids[: 4 * n], tokens))
                if 4 * n < len(ids):
                    pieces.insert(0, (doc_id, start + n, ids[4 * n :], tokens))
                room -= n
            self._close(taken)
            left -= size

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(_NAMES)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_NAMES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; a null text is that id alone. Returns one
    row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32``
    (of its ids as little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset``. Repeated rows are packed once each; an empty table gives no rows. ``capacity`` must
    be a power of two. A task that runs again gives the same rows, as it reads the same split.
    ``tokenizer_file`` must be readable on every worker.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)
        end = _little_endian([end_id])
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                packer.add(doc_id, tokenizer.encode(text.as_py() or "") + end)
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(pack, SCHEMA)
