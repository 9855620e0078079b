"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probabilities over one fixed public piece vocabulary. The likelihood of
a word sums over all ways to cut it into pieces, by a forward recursion; a text's likelihood is the
product over its words. The piece probabilities are trained by expectation maximisation on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from lakewatch.llm.words import prefix_sums, slices, text_buffers, word_spans

TRAINED_BYTES = 64  # longer runs of letters take no part in training
BYTES_AT_ONCE = 1 << 20  # of words scored together
SLICE = 4 << 20
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True
_SCALE = 8.0  # per byte, keeps the forward sums within range


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and the accented capitals of Latin-1 in UTF-8 bytes."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    out[accented] += 32
    return out


def distinct_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes with the distinct letter runs in them (starts, lengths), the run that each
    word of the texts is, and the index of each text's first word."""
    data = _lower(data)
    starts, ends = word_spans(_LETTER[data], bounds)
    if not len(starts):
        return data, starts, starts, starts, np.zeros(len(bounds), np.int64)
    sums, down = prefix_sums(data)
    hashes = (sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return data, starts[first], (ends - starts)[first], which, np.searchsorted(starts, bounds)


class Pieces:
    """The vocabulary's letter pieces as hashes; piece 0 stands for none."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        spelled = {bytes([b]) for b in range(256)}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("\u2581", " ").encode()
            body = piece.removeprefix(b" ")
            if body and _LETTER[np.frombuffer(body, np.uint8)].all():
                spelled.add(piece)
        ordered = sorted(spelled, key=self._hash)
        self.hashes = np.array([0] + [self._hash(p) for p in ordered], dtype=np.uint64)
        self.lengths = np.array([0] + [len(p) for p in ordered])
        self.longest = int(self.lengths.max())
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for b in piece:
            value = (value * 0x9E3779B97F4A7C15 + (b + 1) * 0xD6E8FEB86659FD93) % 2**64
        return value

    def match(self, matrix: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """For each piece length, the piece that starts at each byte of each word (0: none).

        ``matrix`` has a word per column, a byte per row."""
        rows, values = matrix.shape[0], (matrix.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        running, out = np.zeros_like(values), []
        for n in range(1, min(self.longest, rows) + 1):
            running = running[: rows - n + 1] * np.uint64(0x9E3779B97F4A7C15) + values[n - 1 :]
            found = np.zeros(running.shape, dtype=np.int32)
            fits = self.seen[running >> np.uint64(42)] & (np.arange(n, rows + 1)[:, None] <= lengths)
            at = np.minimum(np.searchsorted(self.hashes, running[fits]), len(self.hashes) - 1)
            found[fits] = np.where(self.hashes[at] == running[fits], at, 0)
            out.append(found)
        return out


def word_matrices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of like length as columns of bytes after a leading space: (indices, bytes, lengths)."""
    order = np.argsort(lengths, kind="stable")
    tops = [0, 5, 8, 11, 15, 22, 34, 65]
    while len(lengths) and tops[-1] <= lengths[order[-1]]:
        tops.append(2 * tops[-1])
    edges = np.searchsorted(lengths[order], tops)
    for a, b, top in zip(edges[:-1], edges[1:], tops[1:], strict=True):
        step = max(1, min(50_000, BYTES_AT_ONCE // top))
        for c in range(a, b, step):
            rows = order[c : min(b, c + step)]
            size = int(lengths[rows].max())
            at = np.minimum(starts[rows] + np.arange(size)[:, None], len(data) - 1)
            yield rows, np.vstack([np.full(len(rows), 32, np.uint8), data[at]]), lengths[rows] + 1


def forward(found: list[np.ndarray], weights: np.ndarray, size: int, count: int) -> np.ndarray:
    """Sum over the segmentations of each word prefix: (position, word, language)."""
    total = np.zeros((size + 1, count, weights.shape[1]))
    total[0] = 1
    for end in range(1, size + 1):
        for n in range(1, min(end, len(found)) + 1):
            piece = found[n - 1][end - n]
            hit = np.flatnonzero(piece)
            if len(hit):
                total[end, hit] += total[end - n, hit] * weights[piece[hit]]
    return total


def log_sums(found: list[np.ndarray], weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Logarithm of each whole word's sum over its segmentations: (word, language).

    Only the sums of the last few positions are kept, and they are scaled as they go, so that a word
    can have any length.
    """
    out, scale = np.zeros((2, len(sizes), weights.shape[1]))
    recent = [np.ones_like(out)]
    for end in range(1, int(sizes.max()) + 1):
        total = np.zeros_like(out)
        for n, before in enumerate(reversed(recent), 1):
            piece = found[n - 1][end - n]
            hit = np.flatnonzero(piece)
            if len(hit):
                total[hit] += before[hit] * weights[piece[hit]]
        recent = [*recent[-(len(found) - 1) :], total] if len(found) > 1 else [total]
        done = np.flatnonzero(sizes == end)
        out[done] = np.log(total[done]) + scale[done]
        if end % 16 == 0:
            most = np.max(recent, axis=0)
            most[most == 0] = 1
            recent = [r / most for r in recent]
            scale += np.log(most)
    return out


class LanguageModel:
    """Piece probabilities (piece, language) and the languages' names."""

    def __init__(self, pieces: Pieces, names: list[str], probabilities: np.ndarray):
        self.pieces, self.names, self.probabilities = pieces, names, probabilities
        self.weights = probabilities * _SCALE ** pieces.lengths[:, None]
        self.weights[0] = 0

    def word_scores(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each word under each language."""
        out = np.zeros((len(starts), len(self.names)))
        for rows, matrix, sizes in word_matrices(data, starts, lengths):
            out[rows] = log_sums(self.pieces.match(matrix, sizes), self.weights, sizes) - sizes[:, None] * np.log(_SCALE)
        return out

    def text_scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each text under each language, and its number of words."""
        data, bounds = text_buffers(column)
        scores, counts = np.zeros((len(column), len(self.names))), np.zeros(len(column), np.int64)
        for first, last in slices(bounds, SLICE):
            part = bounds[first : last + 1]
            low, starts, lengths, which, at = distinct_words(data[part[0] : part[-1]], part - part[0])
            counts[first:last] = np.diff(at)
            if len(starts):
                running = np.zeros((len(which) + 1, len(self.names)))
                np.cumsum(self.word_scores(low, starts, lengths)[which], axis=0, out=running[1:])
                scores[first:last] = running[at[1:]] - running[at[:-1]]
        return scores, counts


def fit_pieces(pieces: Pieces, words: list[bytes], counts: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language from counted words, by expectation maximisation."""
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    chosen = np.where(pieces.lengths > 0, 8.0 ** -np.minimum(pieces.lengths, 4.0), 0)
    chosen /= chosen.sum()
    batches = [(rows, m.shape[0], sizes, pieces.match(m, sizes)) for rows, m, sizes in word_matrices(data, starts, lengths)]
    for _ in range(rounds):
        expected = np.full(len(chosen), 0.01)
        weights = (chosen * _SCALE**pieces.lengths)[:, None]
        weights[0] = 0
        for rows, size, sizes, found in batches:
            ahead = forward(found, weights, size, len(rows))[:, :, 0]
            behind = np.zeros_like(ahead)
            behind[sizes, np.arange(len(rows))] = counts[rows] / ahead[sizes, np.arange(len(rows))]
            for start in range(size - 1, -1, -1):
                for n in range(1, min(size - start, len(found)) + 1):
                    piece = found[n - 1][start]
                    hit = np.flatnonzero(piece)
                    if len(hit):
                        gain = weights[piece[hit], 0] * behind[start + n, hit]
                        behind[start, hit] += gain
                        expected += np.bincount(piece[hit], gain * ahead[start, hit], len(expected))
        expected[0] = 0
        chosen = expected / expected.sum()
    return chosen


def train_language_model(labelled: DataFrame, vocabulary_file: str, sample_per_language: int = 1000) -> LanguageModel:
    """Fit the piece probabilities on up to ``sample_per_language`` documents of each language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without text or label are left out.
    The sample is the documents with the smallest hashes, so it is the same on every run.
    """
    known = labelled.where("text is not null and lang is not null and doc_id is not null")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    # A bar on the hash leaves about twice the sample of each language, so none loads one task.
    sizes = known.groupBy("lang").agg((F.lit(2.0 * sample_per_language * (1 << 40)) / F.count("*")).alias("bar"))
    picked = (
        known.select("lang", "doc_id").join(F.broadcast(sizes), "lang").where(place < F.col("bar")).select("lang", "doc_id")
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= sample_per_language).select("lang", "doc_id").distinct()
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch["text"])
            for first, last in slices(bounds, 1):
                lang = batch["lang"][first].as_py()
                part = data[bounds[first] : bounds[last]]
                low, starts, lengths, which, _ = distinct_words(part, np.array([0, len(part)]))
                short = np.flatnonzero(lengths <= TRAINED_BYTES)
                words = [low[s : s + n].tobytes() for s, n in zip(starts[short].tolist(), lengths[short].tolist(), strict=True)]
                found = np.bincount(which, minlength=len(lengths))[short]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()), pa.array(found, pa.int64())], names=["lang", "word", "n"])

    sample = known.select("lang", "doc_id", "text").join(F.broadcast(picked), ["lang", "doc_id"])
    counted = (
        sample.select("lang", "text").mapInArrow(count, "lang string, word binary, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow()
    )
    pieces, names, columns = Pieces(vocabulary_file), sorted(set(counted["lang"].to_pylist())), []
    for name in names:
        own = counted.filter(pc.equal(counted["lang"], name)).sort_by("word")
        columns.append(fit_pieces(pieces, own["word"].to_pylist(), own["n"].to_numpy().astype(float)))
    return LanguageModel(pieces, names, np.stack(columns, axis=1) if columns else np.zeros((len(pieces.hashes), 0)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the model's posterior probability, to every row of ``docs``.

    Only ``text`` is read. A text that is null, empty or without letters gets ``und`` and 0, and so
    does every text if the model knows no language. Equal likelihoods go to the first name.
    """
    kept = docs.drop("lang_pred", "score")
    names, shared = model.names, docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, counts = shared.value.text_scores(batch["text"])
            best = scores.argmax(axis=1) if names else np.zeros(len(scores), int)
            top = 1 / np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -700)).sum(axis=1) if names else counts * 0.0
            letters = (counts > 0) & bool(names)
            plain = pc.fill_null(pc.match_substring_regex(batch["text"], "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(letters & ~plain).tolist():  # bytes past ASCII need not be letters
                letters[i] = any(map(str.isalpha, batch["text"][i].as_py()))
            labels = [names[b] if ok else "und" for b, ok in zip(best.tolist(), letters.tolist(), strict=True)]
            columns = [*batch.columns, pa.array(labels, pa.string()), pa.array(np.where(letters, top, 0.0), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(predict, schema)
