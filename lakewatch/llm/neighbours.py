"""Approximate nearest neighbours over balanced posting lists.

The centroids stay in memory with a graph of their neighbours; the vectors lie in posting lists on
Spark. A vector near a boundary is replicated to every list whose centroid is almost as close as
the nearest one, and a query reads only the lists within a distance ratio of its nearest centroid.
Both find these lists by walking the graph. The ratio, and how many lists the walk keeps, are measured
on the table: some queries are compared with every vector, and both are set so that the lists hold
nearly all of their true neighbours.
Largest inner product becomes smallest distance by one more component that gives all vectors the
same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.sampling import smallest_hashes
from lakewatch.llm.storage import saved

SAMPLE = 40_000  # vectors that place the centroids
MOST_LISTS = 8192
LIST_SIZE = 200  # vectors a list is meant to hold; more lists than MOST_LISTS are never made
DEGREE, BEAM = 16, 24
REPLICAS, REPLICA_RATIO = 2, 1.10  # every copy is compared, so more of them find less for the same work
IN_LISTS, IN_RATIO = 0.96, 0.99  # shares of the true neighbours within the lists read, and within the ratio
MEASURED_QUERIES = 200
SHELVES, LISTS_PER_SHELF = 16, 40  # lists of a shelf are compared together; at least so many shelves
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 20_000, 20_000


class CentroidGraph:
    """Centroids of balanced clusters, each linked to its nearest others."""

    def __init__(self, sample: np.ndarray, lists: int, longest: float, seed: int = 11):
        self.longest = longest
        draw = np.random.default_rng(seed)
        clusters, points = [np.arange(len(sample))], self.lifted(sample)
        while len(clusters) < lists and max(map(len, clusters)) > 1:
            clusters.sort(key=len)
            clusters += self._halves(points, clusters.pop(), draw)
        self.centroids = np.stack([points[c].mean(axis=0) for c in clusters]).astype(np.float32)
        near = [np.argpartition(self._distances(self.centroids[k : k + 512]), min(DEGREE, len(clusters) - 1), axis=1)[:, : DEGREE + 1] for k in range(0, len(clusters), 512)]
        self.graph = np.concatenate(near)
        self.graph[:, -1] = draw.permutation(len(clusters))  # a far link keeps the graph connected
        self.entries = draw.permutation(len(clusters))[: 2 * BEAM]

    def _distances(self, points: np.ndarray) -> np.ndarray:
        return (points**2).sum(axis=1)[:, None] + (self.centroids**2).sum(axis=1) - 2 * points @ self.centroids.T

    @staticmethod
    def _halves(points: np.ndarray, members: np.ndarray, draw: np.random.Generator) -> list[np.ndarray]:
        """Split a cluster into two of equal size along the line between two means."""
        own = points[members]
        a, b = own[draw.choice(len(own), 2, replace=False)]
        for _ in range(6):
            side = own @ (a - b)
            order = np.argsort(side, kind="stable")
            a, b = own[order[len(own) // 2 :]].mean(axis=0), own[order[: len(own) // 2]].mean(axis=0)
        return [members[order[: len(own) // 2]], members[order[len(own) // 2 :]]]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that makes them all as long as the longest."""
        rest = np.maximum(self.longest**2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0)
        return np.concatenate([vectors, np.sqrt(rest)[:, None]], axis=1).astype(np.float32)

    def as_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Query vectors at the stored length; a query's own length does not change its order."""
        size = np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
        return np.concatenate([vectors * (self.longest / size), np.zeros_like(size)], axis=1).astype(np.float32)

    def search(self, points: np.ndarray, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(point, centroid) pairs: up to ``most`` centroids within ``ratio`` of the nearest distance.

        A beam walks the graph from fixed entries until it stops improving.
        """
        rows, lists = [], []
        width = min(max(BEAM, most), len(self.centroids))
        together = max(8, min(256, 8192 // width))
        for first in range(0, len(points), together):
            own = points[first : first + together]
            beam = np.broadcast_to(self.entries, (len(own), len(self.entries)))
            best = None
            while True:
                near = np.sort(np.concatenate([beam, self.graph[beam].reshape(len(own), -1)], axis=1), axis=1)
                gaps = ((self.centroids[near] - own[:, None, :]) ** 2).sum(axis=2)
                gaps[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
                pick = np.argsort(gaps, axis=1, kind="stable")[:, :width]
                beam, gap = np.take_along_axis(near, pick, axis=1), np.take_along_axis(gaps, pick, axis=1)
                reached = np.where(np.isfinite(gap), gap, 0).sum() + 1e9 * np.isinf(gap).sum()
                if best is not None and reached >= best * (1 - 1e-6):
                    break
                best = reached
            fits = (gap <= gap[:, :1] * ratio**2 + 1e-12)[:, :most] & np.isfinite(gap[:, :most])
            row, column = np.nonzero(fits)
            rows.append(row + first)
            lists.append(beam[row, column])
        return np.concatenate(rows or [[]]).astype(np.int64), np.concatenate(lists or [[]]).astype(np.int64)

    def relative_distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each query to every centroid, as a multiple of the smallest."""
        gaps = np.maximum(self._distances(points), 1e-12)
        return gaps / gaps.min(axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.float32)


def best_of_each(query: np.ndarray, rep: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` highest scores of each query, ties to the smaller ``rep``; a repeated pair counts once."""
    order = np.lexsort((-score, rep, query))
    query, rep, score = query[order], rep[order], score[order]
    new = np.ones(len(query), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (rep[1:] != rep[:-1])
    query, rep, score = query[new], rep[new], score[new]
    order = np.lexsort((rep, -score, query))
    query, rep, score = query[order], rep[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < most], rep[place < most], score[place < most]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that can take part: an id, the usual length, finite components, not all zero."""
    inside = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & inside & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0))


def measured_reach(copies: DataFrame, stored: DataFrame, wanted: DataFrame, graph: CentroidGraph, count: int) -> tuple[int, float]:
    """How many lists a query reads at most, and the distance ratio within which they lie.

    They are set so that the nearest lists hold the share IN_LISTS of some queries' true neighbours,
    and the lists within the ratio the share IN_RATIO.
    """
    some = smallest_hashes(wanted.select("rep", "embedding"), "rep", MEASURED_QUERIES).toArrow()
    if not some.num_rows:
        return 1, 1.0
    asks, points = some["rep"].to_numpy(), _matrix(some["embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids = batch["rep"].to_numpy()
                scores = points.astype(np.float64) @ _matrix(batch["embedding"]).astype(np.float64).T
                scores[asks[:, None] == ids] = -np.inf
                most = min(count, len(ids))
                bar = np.partition(scores, -most, axis=1)[:, -most]
                q, v = np.nonzero((scores >= bar[:, None]) & np.isfinite(scores))
                yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(ids[v]), pa.array(scores[q, v])], names=["query", "rep", "score"])

    hits = copies.select("rep", "embedding").mapInArrow(compare, "query long, rep long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    true = hits.withColumn("n", F.row_number().over(order)).where(F.col("n") <= count).select("query", "rep")
    held = stored.select("rep", "list").join(F.broadcast(true), "rep").toPandas()
    if held.empty:
        return 1, 1.0
    far = graph.relative_distances(graph.as_queries(points))
    held["far"] = far[held["query"], held["list"]]
    held["place"] = far.argsort(axis=1).argsort(axis=1)[held["query"], held["list"]] + 1
    nearest = held.groupby(["query", "rep"])[["place", "far"]].min()
    place, bar = nearest["place"].quantile(IN_LISTS), nearest["far"].quantile(IN_RATIO)
    return int(np.ceil(place)), float(np.sqrt(bar)) * (1 + 1e-5)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """For each query the ``count`` vectors with the largest inner product, other than itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a subset of its rows. Every vector
    is indexed; only the centroids are placed on a bounded sample. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score`` in double precision, ties by smaller ``vec_id``. Null, zero and
    non-finite vectors take no part, nor do lengths other than the most common one. Equal vectors
    are searched once and stand for all their ids.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= count + 1)
    copies = saved(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(F.col("ids")[0].alias("rep"), "ids", "embedding"), "distinct-vectors")
    asked = usable_vectors(queries).select("vec_id", "embedding").distinct()
    asked = saved(asked.join(copies.select("rep", "embedding"), "embedding").select(F.col("vec_id").alias("query_id"), "rep"), "queries")

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    stats = copies.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not stats.n:
        return spark.createDataFrame([], result)
    sample = smallest_hashes(copies.select("rep", "embedding"), "rep", SAMPLE).toArrow()
    lists = int(min(MOST_LISTS, max(1, stats.n // LIST_SIZE)))
    graph = spark.sparkContext.broadcast(CentroidGraph(_matrix(sample["embedding"]), lists, stats.longest * (1 + 1e-6)))

    def listed(near: np.ndarray, row: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(near, pa.int64()), *batch.take(pa.array(row, pa.int64())).columns], names=["list", "rep", "embedding"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                row, near = graph.value.search(graph.value.lifted(_matrix(batch["embedding"])), REPLICAS, REPLICA_RATIO)
                yield listed(near, row, batch)

    schema = "list long, rep long, embedding array<float>"
    stored = saved(copies.select("rep", "embedding").mapInArrow(assign, schema), "posting-lists")
    wanted = copies.join(asked.select("rep").distinct(), "rep", "left_semi")
    most, ratio = measured_reach(copies, stored, wanted, graph.value, count)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 128):
                part = batch.slice(first, 128)
                row, near = graph.value.search(graph.value.as_queries(_matrix(part["embedding"])), most, ratio)
                yield listed(near, row, part)

    probes = saved(wanted.select("rep", "embedding").mapInArrow(probe, schema), "probes")

    # A query reads many lists, so lists are compared by shelves and each shelf names a query's best once.
    # Full shelves and those with many queries are cut into blocks; the table of blocks has a row a shelf.
    shelf = (F.col("list") % max(SHELVES, lists // LISTS_PER_SHELF)).alias("shelf")
    blocks = F.broadcast(
        stored.groupBy(shelf).agg(F.ceil(F.count("*") / VECTORS_PER_BLOCK).cast("int").alias("v_blocks"))
        .join(probes.groupBy(shelf).agg(F.ceil(F.count("*") / QUERIES_PER_BLOCK).cast("int").alias("q_blocks")), "shelf")
    )

    def blocked(df: DataFrame, own: str, other: str) -> DataFrame:
        return (
            df.select(shelf, "*").join(blocks, "shelf")
            .withColumn(own[0], F.pmod(F.xxhash64("rep"), F.col(own)).cast("int"))
            .withColumn(other[0], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .select("shelf", "v", "q", "list", "rep", "embedding").groupBy("shelf", "v", "q")
        )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        ids, base, held = left["rep"].to_numpy(), _matrix(left["embedding"]), left["list"].to_numpy()
        asks, points, read = right["rep"].to_numpy(), _matrix(right["embedding"]), right["list"].to_numpy()
        for one in np.intersect1d(held, read):
            inside, asking = np.flatnonzero(held == one), np.flatnonzero(read == one)
            own = base[inside].astype(np.float64)
            for k in range(0, len(asking), 256):
                some = asking[k : k + 256]
                scores = points[some].astype(np.float64) @ own.T
                most = min(count + 1, len(inside))
                bar = np.partition(scores, -most, axis=1)[:, -most]
                q, v = np.nonzero(scores >= bar[:, None])
                for column, values in zip(found, (asks[some[q]], ids[inside[v]], scores[q, v]), strict=True):
                    column.append(values)
        best = best_of_each(*(np.concatenate(c) for c in found), count + 1)
        return pa.table(dict(zip(("query", "rep", "score"), best, strict=True)))

    hits = blocked(stored, "v_blocks", "q_blocks").cogroup(blocked(probes, "q_blocks", "v_blocks")).applyInArrow(compare, "query long, rep long, score double")
    hits = hits.groupBy("query", "rep").agg(F.max("score").alias("score"))
    best = hits.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "rep"))).where(F.col("n") <= count + 1)
    named = best.join(copies.select("rep", "ids"), "rep").select("query", F.transform("ids", lambda i: F.struct((-F.col("score")).alias("less"), i.alias("vec_id"))).alias("found"))
    top = named.groupBy("query").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, count + 1).alias("found"))
    answers = asked.join(top, F.col("rep") == F.col("query"))
    others = F.slice(F.filter("found", lambda x: x.vec_id != F.col("query_id")), 1, count)
    return answers.select("query_id", F.posexplode(others)).select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id", (-F.col("col.less")).alias("score"))
