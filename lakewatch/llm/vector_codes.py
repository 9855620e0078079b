"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components are small integers, so a dimension takes few distinct values. For each dimension a batch
keeps a dictionary of these values and a table of their squared differences to all codebook entries.
The distances of a part are then rows taken from such tables by dictionary code and added up.
Codebooks are refined by sums and counts over all vectors, and only these sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.storage import saved

SCALE = 256
LARGEST = 1 << 25  # scaled components stay within this, so that squared distances fit 64 bits
ROWS = 4096  # vectors compared at a time
COMMON_SHARE = 1000  # a label with over 1 / COMMON_SHARE of all rows is joined by broadcast


def integer_matrix(column: pa.Array) -> np.ndarray:
    """Components times SCALE, rounded down, as one row per vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and part the index of the nearest entry, ties to the lower, and its squared distance.

    ``codebooks`` has the shape (parts, entries, dimensions of a part).
    """
    parts, entries, width = codebooks.shape
    codes, errors = np.empty((2, len(vectors), parts), np.int64)
    distances, taken = np.empty((2, len(vectors), entries), np.int64)
    for part in range(parts):
        distances[:] = 0
        for d in range(width):
            values, at = np.unique(vectors[:, part * width + d], return_inverse=True)
            table = (values[:, None] - codebooks[part, :, d]) ** 2
            distances += table.take(at, axis=0, out=taken, mode="clip")
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances[np.arange(len(vectors)), codes[:, part]]
    return codes, errors


def _usable(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows with finite components only, of the most common length that has equal parts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.selectExpr("cast(vec_id as long) as vec_id", "cast(embedding as array<double>) as embedding", "label").where(finite)
    length = F.size("embedding").alias("n")
    usual = rows.where((length > 0) & (length % parts == 0)).groupBy(length).count().orderBy(F.desc("count"), "n").first()
    return rows.where(length == (usual.n if usual else -1))


def _first_vectors(rows: DataFrame, entries: int) -> np.ndarray:
    """Integer vectors of the smallest ids; each task hands on its own smallest ones."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[float]] = {}
        for batch in batches:
            ids = batch["vec_id"].to_numpy(zero_copy_only=False)
            bar = sorted(held)[-1] if len(held) == entries else None
            near = np.arange(len(ids)) if bar is None else np.flatnonzero(ids <= bar)
            wanted = set(np.unique(ids[near])[:entries].tolist())
            for i in near.tolist():
                if ids[i] in wanted:
                    own = batch["embedding"][i].as_py()
                    held[int(ids[i])] = min(held.get(int(ids[i]), own), own)
            held = {i: held[i] for i in sorted(held)[:entries]}
        columns = [pa.array(held.keys(), pa.int64()), pa.array(held.values(), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "embedding"])

    found = rows.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(smallest, "vec_id long, embedding array<double>")
    found = found.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").limit(entries)
    return integer_matrix(found.toArrow()["embedding"].combine_chunks())


def _refined(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            vectors = integer_matrix(batch["embedding"])
            for first in range(0, len(vectors), ROWS):
                own = vectors[first : first + ROWS]
                at = nearest_entries(own, codebooks)[0] + np.arange(parts) * entries
                for part in range(parts):
                    np.add.at(total, at[:, part], np.insert(own[:, part * width : (part + 1) * width], 0, 1, axis=1))
        used = np.flatnonzero(total[:, 0])
        columns = [pa.array(used), *(pa.array(c) for c in total[used].T)]
        yield pa.RecordBatch.from_arrays(columns, names=["entry", *names])

    names = [f"s{i}" for i in range(width + 1)]
    sums = rows.select("embedding").mapInArrow(add, "entry long, " + ", ".join(f"{n} long" for n in names))
    new = codebooks.reshape(-1, width).copy()
    for entry, count, *total in sums.groupBy("entry").agg(*(F.sum(n) for n in names)).collect():
        new[entry] = [t // count for t in total]
    return new.reshape(codebooks.shape)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def train_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks of shape (parts, entries, dimensions of a part), learnt from all usable vectors.

    They start as the vectors of the ``entries`` smallest ids (fewer, if the table has fewer); of
    repeated rows of an id the smallest vector counts. An empty table gives no entries.
    """
    rows = _usable(vectors, parts)
    first = _first_vectors(rows, entries)
    codebooks = first.reshape(len(first), parts, -1).swapaxes(0, 1) if len(first) else np.zeros((parts, 0, 1), np.int64)
    for _ in range(rounds if len(first) else 0):
        codebooks = _refined(rows, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Codes of all usable vectors of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Returns ``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error``, the squared
    distance to what the code stands for. Vectors that are null or hold null or non-finite
    components have no code, nor have those of a length other than the most common one. Repeated rows
    are encoded once each. Components past 131,072 count as that, with their sign.
    """
    rows = _usable(vectors, len(codebooks))
    label = vectors.schema["label"].dataType.simpleString()
    digits = np.array([f"{i:02x}" for i in range(codebooks.shape[1])])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                codes, errors = nearest_entries(integer_matrix(part["embedding"]), codebooks)
                columns = [part["vec_id"], part["label"], pa.array(map("".join, digits[codes])), pa.array(errors.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    if not codebooks.shape[1]:
        return rows.selectExpr("vec_id", "label", "'' as code", "0L as error").where("false")
    return rows.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows of the label; null is a label too.

    Few labels can hold a large share of the rows. Their sums are broadcast, so that no task gets all
    rows of such a label; the other rows are joined by label.
    """
    coded = saved(coded, "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    sums = saved(sums, "label-errors")
    bar = (sums.agg(F.sum("n")).first()[0] or 0) / COMMON_SHARE
    common, rare = F.broadcast(sums.where(F.col("n") > bar).drop("n")), sums.where(F.col("n") <= bar).drop("n")
    same = F.col("label").eqNullSafe(F.col("of"))
    return coded.join(common, same).drop("of").union(coded.join(common, same, "left_anti").join(rare, same).drop("of"))
