"""Ranked lexical search over term owners in a pipeline.

The terms of the queries are dealt to a few owners, and each owner's posting lists are a stage. For
every block of documents a bundle with all queries visits the owners one after another by cogroup. It
carries sparse accumulators, the scores so far, and each owner adds the integer contributions of its
terms. Owners of rare terms come first. A document whose score can no longer reach a place in the
block's own ranking then leaves the bundle, which changes no result. The ranking over all blocks is
made at the end from each block's best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.storage import new_folder
from lakewatch.llm.words import mix, prefix_sums, slices, text_buffers, word_spans

OWNERS = 4
DOCS_PER_BLOCK = 8192
QUERIES_AT_ONCE, QUERY_BYTES_AT_ONCE = 500, 8 << 20  # more queries are searched in several passes
MOST_PER_WEIGHT = 1_000_000  # a term adds less than so many times its weight

_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BUNDLE = "block long, ids array<long>, lengths array<long>, held array<int>, at binary, scores binary"
_LISTS = "block long, owner int, ids array<long>, lengths array<long>, terms array<int>, counts array<int>, at binary, times binary"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def text_terms(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of whole texts the 64-bit hashes of all their terms, and where each text's terms start.

    Terms are runs of ASCII letters and digits and of all characters past ASCII; A-Z count as a-z.
    """
    data, bounds = text_buffers(column)
    for first, last in slices(bounds):
        part = bounds[first : last + 1] - bounds[first]
        own = data[bounds[first] : bounds[last]]
        begin, end = word_spans(_IN_TERM[own], part)
        sums, down = prefix_sums(own)
        yield mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)), np.searchsorted(begin, part)


@dataclass
class Queries:
    """Distinct terms of some queries, and for each term the queries that hold it and how often."""

    ids: list[int | None]
    vocabulary: np.ndarray  # sorted hashes
    owner: np.ndarray
    starts: np.ndarray  # term t has the entries starts[t] to starts[t + 1] of the next two
    holders: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> Queries:
        found = [np.split(hashes, starts[1:-1]) for hashes, starts in text_terms(items["text"])]
        texts = [hashes for part in found for hashes in part]
        words = np.concatenate([np.zeros(0, np.uint64), *texts])
        vocabulary, term = np.unique(words, return_inverse=True)
        pairs, times = np.unique(term * len(texts) + np.repeat(np.arange(len(texts)), list(map(len, texts))), return_counts=True)
        holding = np.bincount(pairs // max(1, len(texts)), minlength=len(vocabulary))
        order = np.argsort(holding, kind="stable")
        owner = np.empty(len(vocabulary), np.int64)
        owner[order] = (np.cumsum(holding[order]) - 1) * OWNERS // max(1, len(pairs))
        starts = np.concatenate([[0], np.cumsum(holding)])
        return cls(items["item_id"].to_pylist(), vocabulary, owner, starts, pairs % max(1, len(texts)), times)

    def most_left(self, weights: np.ndarray, owner: int) -> np.ndarray:
        """What the owners after ``owner`` can add to a document's score, for each query."""
        held = np.repeat(weights * (self.owner > owner), np.diff(self.starts)) * self.times
        total = np.zeros(len(self.ids), np.int64)
        np.add.at(total, self.holders, held * MOST_PER_WEIGHT)
        return total


def _posting_lists(docs: DataFrame, queries: Queries) -> DataFrame:
    """For each block of documents a row with their ids and lengths (owner -1) and one row an owner."""
    vocabulary = queries.vocabulary
    names = _names(_LISTS)

    def matches(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lengths of all texts, (term, document) pairs as one number each, and their frequencies."""
        lengths, pairs, times, first = [], [], [], 0
        for hashes, starts in text_terms(column):
            near = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            hit = np.flatnonzero(vocabulary[near] == hashes)
            doc = first + np.searchsorted(starts, hit, side="right") - 1
            found, count = np.unique(near[hit] * DOCS_PER_BLOCK + doc, return_counts=True)
            lengths.append(np.diff(starts))
            pairs.append(found)
            times.append(count)
            first += len(starts) - 1
        return tuple(np.concatenate(x) for x in (lengths, pairs, times))

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, len(batch), DOCS_PER_BLOCK):
                part = batch.slice(first, DOCS_PER_BLOCK)
                lengths, pairs, times = matches(part["text"])
                order = np.argsort(pairs, kind="stable")
                term, at, times = pairs[order] // DOCS_PER_BLOCK, pairs[order] % DOCS_PER_BLOCK, times[order]
                rows = [(block, -1, part["doc_id"].to_pylist(), lengths, None, None, None, None)]
                for owner in range(OWNERS):
                    own = queries.owner[term] == owner
                    if own.any():
                        terms, counts = np.unique(term[own], return_counts=True)
                        rows.append((block, owner, None, None, terms, counts, at[own].astype(np.uint16).tobytes(), times[own].astype(np.uint32).tobytes()))
                kinds = (pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.int32())] * 2, pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                block += 1

    path = new_folder(docs.sparkSession, "posting-lists")
    lists = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").mapInArrow(invert, _LISTS)
    lists.write.partitionBy("owner").parquet(path)
    return docs.sparkSession.read.schema(lists.schema).parquet(path)


def _numbers(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_py() or b"", kind)


def _dense(bundle: dict[str, pa.Scalar], queries: int, docs: int) -> np.ndarray:
    """Scores of a bundle as (query, document)."""
    scores = np.zeros((queries, docs), np.int64)
    held = bundle["held"].values.to_numpy()
    scores[np.repeat(np.arange(queries), held), _numbers(bundle["at"], np.uint16)] = _numbers(bundle["scores"], np.int64)
    return scores


def _search(docs: DataFrame, items: pa.Table, count: int) -> DataFrame:
    queries = Queries.of(items)
    lists = _posting_lists(docs, queries)
    blocks = lists.where("owner = -1")
    sizes = blocks.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    frequency = np.zeros(len(queries.vocabulary), np.int64)
    holding = lists.where("owner >= 0").select(F.explode(F.arrays_zip("terms", "counts")).alias("c"))
    for term, n in holding.groupBy("c.terms").agg(F.sum("c.counts")).collect():  # at most the queries' own terms
        frequency[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * sizes.docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    terms = sizes.terms or 1

    def visit(owner: int):
        left = queries.most_left(weights, owner)

        def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
            bundle = {name: bundles[name][0] for name in bundles.column_names}
            lengths = bundle["lengths"].values.to_numpy()
            scores = _dense(bundle, len(queries.ids), len(lengths))
            if postings.num_rows:
                row = {name: postings[name][0] for name in ("terms", "counts", "at", "times")}
                own, counts = row["terms"].values.to_numpy(), row["counts"].values.to_numpy()
                at, times = _numbers(row["at"], np.uint16).astype(np.int64), _numbers(row["times"], np.uint32).astype(np.int64)
                norm = 75 + (lengths.astype(object) * (25 * sizes.docs) // terms).astype(np.int64)
                gain = np.repeat(weights[own], counts) * (1_000_000_000 * times // (1000 * times + 12 * norm[at]))
                ends = np.cumsum(counts)
                for term, first, last in zip(own.tolist(), (ends - counts).tolist(), ends.tolist(), strict=True):
                    for k in range(queries.starts[term], queries.starts[term + 1]):
                        scores[queries.holders[k], at[first:last]] += queries.times[k] * gain[first:last]
            if scores.shape[1] > count:
                bar = np.partition(scores, -count, axis=1)[:, -count]
                scores[scores + left[:, None] < bar[:, None]] = 0
            query, doc = np.nonzero(scores)
            held = np.bincount(query, minlength=len(queries.ids)).astype(np.int32)
            carried = [bundles["block"], bundles["ids"], bundles["lengths"], pa.array([held], pa.list_(pa.int32()))]
            packed = [pa.array([x.tobytes()], pa.binary()) for x in (doc.astype(np.uint16), scores[query, doc])]
            return pa.table(dict(zip(_names(_BUNDLE), [*carried, *packed], strict=True)))

        return add

    none = F.array_repeat(F.lit(0), len(queries.ids))
    bundles = blocks.select("block", "ids", "lengths", none.alias("held"), F.lit(b"").alias("at"), F.lit(b"").alias("scores"))
    for owner in range(OWNERS):
        postings = lists.where(F.col("owner") == owner).select("block", "terms", "counts", "at", "times")
        bundles = bundles.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(visit(owner), _BUNDLE)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch.to_pylist():
                query = np.repeat(np.arange(len(queries.ids)), bundle["held"])
                doc = pa.array(bundle["ids"], pa.int64()).take(pa.array(np.frombuffer(bundle["at"], np.uint16)))
                columns = [pa.array(query), pa.array([queries.ids[q] for q in query.tolist()], pa.int64()), doc, pa.array(np.frombuffer(bundle["scores"], np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "item_id", "doc_id", "score"])

    found = bundles.select("ids", "held", "at", "scores").mapInArrow(unpack, "query long, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` documents with the highest scores above 0 for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by
    ascending ``doc_id``, null first. The score adds up, over the item's terms with repeats, the term's
    weight times its saturated frequency in the document, all in 64-bit integers. Null and empty texts
    have no terms: such documents are never found and such items find nothing. Repeated rows of
    ``docs`` are documents of their own, repeated rows of ``items`` are one item. An empty table on
    either side gives no rows. Terms are told apart by 64-bit hashes.
    """
    items = items.selectExpr("cast(item_id as long) as item_id", "cast(text as string) as text").distinct()
    size = items.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    passes = max(1, -(-size.n // QUERIES_AT_ONCE), -(-(size.bytes or 0) // QUERY_BYTES_AT_ONCE))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        if any(len(hashes) for hashes, _ in text_terms(part["text"])):
            own = _search(docs, part, count)
            found = own if found is None else found.union(own)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found
