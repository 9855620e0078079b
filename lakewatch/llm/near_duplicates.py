"""Exact n-gram Jaccard join by set size: subsets for small sets, inverted lists for large ones.

Two texts link when their sets of word shingles have a Jaccard similarity of at least a threshold.
Every pair that can reach it shares a key:

- A *light* (small) set is keyed by all of its subsets of the fixed sizes that a link needs.
- A *heavy* (large) set is cut by hash range into more segments than a linked pair can have differing
  shingles, so some segment is equal in both. Each segment is an inverted list of the sets holding
  exactly it. Some segments are spare, so a set can leave out its emptiest ones. Shingles that many
  texts share, as in repeated passages, are left out before the cut if enough others remain; a linked
  pair differs in no more shingles without them. So the lists rarely join texts that have only such a
  passage in common. Which shingles these are is measured on a sample; it changes the work, not the links.

The size at which enumeration costs more keys than segments is the boundary. Sets that share a key
form families; inside a family the exact similarity decides. Copies of one set travel once, and
every list links its members to one of them, so a hot list grows with its members, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.components import connected_components
from lakewatch.llm.key_filter import split_by_keys
from lakewatch.llm.storage import remove, saved, saved_at
from lakewatch.llm.words import mix, shingle_sets

MOST_KEYS = 4_000_000  # keys that a task holds at a time
SAMPLE_TEXTS, COMMON = 10_000, 3  # a shingle in so many of so many distinct texts is common
EDGES_PER_TASK = 2_000_000  # candidate links that a task reduces together
SHINGLES_PER_BLOCK = 2_000_000  # shingles of one family compared in one task

_NO_SHINGLES = np.zeros(0, dtype=np.uint64)


class Scheme:
    """Keys for shingle sets at a similarity of ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [0]  # largest size of each size class; linked sets are in one or two neighbours
        while self.tops[-1] < 1 << 40:
            self.tops.append((self.tops[-1] + 1) * 100 // percent)
        self.differing = [2 * top * (100 - percent) // (100 + percent) for top in self.tops]
        self.spare = [1 + d // 5 for d in self.differing]
        self.segments = [d + 1 + s for d, s in zip(self.differing, self.spare, strict=True)]
        self.light = 0
        while self._subsets(self.light + 1) <= self._segments(self.light + 1):
            self.light += 1

    def removed(self, size: int) -> list[int]:
        """How many shingles a set of ``size`` leaves out in the subsets that links need."""
        p = self.percent
        partners = range(-(-size * p // 100), size * 100 // p + 1)
        common = {-(-p * (size + other) // (100 + p)) for other in partners}
        return sorted(size - c for c in common if 0 < c <= size)

    def size_class(self, size: int) -> int:
        return int(np.searchsorted(self.tops, size))

    def _subsets(self, size: int) -> int:
        return sum(comb(size, r) for r in self.removed(size))

    def _segments(self, size: int) -> int:
        c = self.size_class(size)
        return self.segments[c] + self.segments[c + 1]

    def most_keys(self, size: int) -> int:
        """A bound on the number of keys of a set of ``size`` shingles."""
        light = self._subsets(size) if size <= self.light else 0
        return light + (2 * self._segments(size) if size * 100 // self.percent > self.light else 0)

    def keys(self, shingles: np.ndarray, common: np.ndarray = _NO_SHINGLES) -> np.ndarray:
        """64-bit keys of a sorted, non-empty shingle set; ``common`` is sorted too."""
        size, out = len(shingles), []
        if size <= self.light:
            total = int(shingles.sum())
            values = shingles.tolist()
            for r in self.removed(size):
                sums = [(total - sum(left_out)) & (2**64 - 1) for left_out in combinations(values, r)]
                out.append(np.array(sums, dtype=np.uint64) + np.uint64((size - r) * 0x9E3779B97F4A7C15 % 2**64))
        if size * 100 // self.percent > self.light:
            rare = shingles
            if len(common):
                rare = shingles[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles]
            c = self.size_class(size)
            for tag in (c, c + 1):
                # Two linked sets both have rare keys, or one has few rare shingles and both have full keys.
                if 2 * len(rare) >= 3 * self.differing[tag]:
                    out.append(self._segment_keys(rare, tag, 2 * tag))
                if 2 * len(rare) < 5 * self.differing[tag]:
                    out.append(self._segment_keys(shingles, tag, 2 * tag + 1))
        return mix(np.concatenate(out))

    def _segment_keys(self, shingles: np.ndarray, tag: int, label: int) -> np.ndarray:
        sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
        np.cumsum(shingles, out=sums[1:])
        edges = np.append(np.searchsorted(shingles, _range_starts(self.segments[tag])), len(shingles))
        held = np.diff(edges)
        # No more than the spare segments are smaller than this, so a link always keeps a common one.
        least = np.partition(held, self.spare[tag])[self.spare[tag]]
        kept = np.flatnonzero(held >= least)
        return np.diff(sums[edges])[kept] ^ mix(kept.astype(np.uint64) + np.uint64(label << 40))


@lru_cache(maxsize=4096)
def _range_starts(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(parts)], dtype=np.uint64)


@lru_cache(maxsize=8)
def scheme(percent: int) -> Scheme:
    return Scheme(percent)


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def _link_to_first(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct key its smallest set, and an edge to it from every other set of the key."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    head = np.ones(len(keys), dtype=bool)
    head[1:] = keys[1:] != keys[:-1]
    hub = sets[head][np.cumsum(head) - 1]
    other = sets != hub
    return keys[head], sets[head], sets[other], hub[other]


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edges that connect what ``a`` and ``b`` connect: one from each node to the
    smallest that it reaches."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = flat[: len(a)], flat[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, further := root[root]):
            root = further
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _short(set_keys: np.ndarray) -> np.ndarray:
    """The upper 40 bits of set keys. They name sets in candidate links only: two sets that share
    them are compared needlessly, never linked wrongly."""
    return set_keys.view(np.uint64) >> np.uint64(24)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**40 in five bytes each."""
    return (numbers >> np.uint64(8)).astype(np.uint32).tobytes() + numbers.astype(np.uint8).tobytes()


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    parts = [np.zeros(0, dtype=np.uint64)]
    for raw in column.to_pylist():
        n = len(raw) // 5
        parts.append(np.frombuffer(raw, np.uint32, n).astype(np.uint64) << np.uint64(8) | np.frombuffer(raw, np.uint8, n, 4 * n))
    return np.concatenate(parts)


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted shingles that at least COMMON of about SAMPLE_TEXTS distinct texts hold."""
    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))
    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))).distinct()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([_NO_SHINGLES, *shingle_sets(batch["text"], words)])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])

    counted = sample.mapInArrow(spread, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
    return np.sort(counted.where(F.col("n") >= COMMON).select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def shingle_summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``set_key``, equal for equal sets, and
    ``most_keys``, a bound on the keys that its set gets."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = lru_cache(maxsize=65536)(scheme(percent).most_keys)
        for batch in batches:
            found = [(len(s), _set_key(s), bound(len(s))) for s in shingle_sets(batch["text"], words)]
            columns = list(zip(*found, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_shingles", "set_key", "most_keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(summarise, "doc_id long, n_shingles long, set_key long, most_keys long")


def _candidate_edges(docs: DataFrame, words: int, percent: int, ranges: int, common: np.ndarray = _NO_SHINGLES) -> DataFrame:
    """Edges between sets that share a key: ``a``, ``b`` as short set keys."""
    cut_off = np.uint64(max(0, 25 - ranges.bit_length()))  # leaves 40 bits of a key within its range
    known = docs.sparkSession.sparkContext.broadcast(common)

    def by_range(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        sets = np.repeat(_short(np.fromiter(held, np.int64, len(held))), [len(k) for k in held.values()])
        keys, hubs, *edges = _link_to_first(np.concatenate(list(held.values())), sets)
        a, b = stars(*edges)
        starts = _range_starts(ranges)
        cuts = np.append(np.searchsorted(keys, starts), len(keys))
        keys = (keys - np.repeat(starts, np.diff(cuts))) >> cut_off
        ecuts = np.linspace(0, len(a), ranges + 1).astype(int)
        filled = np.flatnonzero((np.diff(cuts) > 0) | (np.diff(ecuts) > 0))
        columns = [[_packed(c[at[r] : at[r + 1]]) for r in filled] for c, at in ((keys, cuts), (hubs, cuts), (a, ecuts), (b, ecuts))]
        return pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names=["range", "keys", "sets", "a", "b"]
        )

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = scheme(percent)
        for batch in batches:
            held: dict[int, np.ndarray] = {}
            count = 0
            for s in shingle_sets(batch["text"], words):
                if len(s) and (key := _set_key(s)) not in held:
                    held[key] = plan.keys(s, known.value)
                    count += len(held[key])
                if count >= MOST_KEYS:
                    yield by_range(held)
                    held, count = {}, 0
            if held:
                yield by_range(held)

    def gather(table: pa.Table) -> pa.Table:
        _, _, a, b = _link_to_first(*(_unpacked(table[c]) for c in ("keys", "sets")))
        a, b = stars(np.concatenate([a, _unpacked(table["a"])]), np.concatenate([b, _unpacked(table["b"])]))
        return pa.table({"a": a.astype(np.int64), "b": b.astype(np.int64)})

    packed = docs.select("text").mapInArrow(spread, "range int, keys binary, sets binary, a binary, b binary")
    return packed.groupBy("range").applyInArrow(gather, "a long, b long").distinct()


def _fewest_edges(edges: DataFrame) -> DataFrame:
    """Edges that connect the same nodes. Each range of keys links a family anew and often to another
    of its sets, so without this the links of a set would grow with the number of ranges."""
    edges, path = saved_at(edges, "candidate-edges")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("a", pa.int64()), ("b", pa.int64())]))
        a, b = stars(table["a"].to_numpy(), table["b"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    fewest = saved(edges.repartition(1 + edges.count() // EDGES_PER_TASK).mapInArrow(reduce, "a long, b long"), "family-edges")
    remove(edges.sparkSession, path)
    return fewest


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index of the first member of each non-empty set's component under exact Jaccard links.

    A set meets the others through the inverted lists of its shingles or through a scan of the sets
    that no component holds yet, whichever reads less: copies leave little to scan, and sets that
    share little have short lists.
    """
    count = len(sets)
    root, free = np.arange(count), np.ones(count, dtype=bool)
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1] if count else np.zeros(0, int)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    holders = np.repeat(root, sizes)[np.argsort(flat, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(flat))])
    mark = np.zeros(len(lists), dtype=np.int32)
    left, left_flat = root.copy(), flat
    for first in range(count):
        waiting = [first] if free[first] else []
        free[first] = False
        while waiting:
            one = waiting.pop()
            own = flat[starts[one] : starts[one + 1]]
            lengths = lists[own + 1] - lists[own]
            if lengths.sum() < len(left_flat):
                at = np.arange(lengths.sum()) + np.repeat(lists[own] - np.cumsum(lengths) + lengths, lengths)
                common = np.bincount(holders[at], minlength=count)
                near = np.flatnonzero(free & (common > 0))
                common = common[near]
            else:
                left_flat, left = left_flat[np.repeat(free[left], sizes[left])], left[free[left]]
                if not len(left):
                    continue
                mark[own] = 1
                near, common = left, np.add.reduceat(mark[left_flat], np.cumsum(sizes[left]) - sizes[left])
                mark[own] = 0
            found = near[100 * common >= percent * (sizes[near] + len(own) - common)]
            root[found], free[found] = first, False
            waiting.extend(found.tolist())
    return root


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets link, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the group. A text
    without words has no shingles and stays alone; repeated rows are copies of each other; an empty
    table gives no rows. Sets are told apart by 64-bit hashes.
    """
    summaries = saved(shingle_summaries(docs, words, percent), "shingle-sets")
    total = summaries.agg(F.sum("most_keys")).first()[0] or 0
    edges = _candidate_edges(docs, words, percent, 1 + total // MOST_KEYS, common_shingles(docs, words))
    families = connected_components(_fewest_edges(edges)).withColumnRenamed("node", "short_key")

    # One document for each distinct set of a family brings the shingles. Its family and block are
    # joined to its id first, so that texts and shingles move once each, and other texts not at all.
    distinct_sets = summaries.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("set_id"), F.first("n_shingles").alias("n"), F.count("*").alias("copies")
    )
    distinct_sets = saved(distinct_sets, "distinct-sets")
    wanted = distinct_sets.join(families, F.shiftrightunsigned("set_key", 24) == F.col("short_key"))
    wanted = saved(wanted.select("set_key", "set_id", "component", "n"), "family-sets")
    blocks = wanted.groupBy("component").agg(F.ceil(F.sum("n") / SHINGLES_PER_BLOCK).cast("int").alias("blocks"))
    placed = saved(wanted.join(blocks, "component").drop("n"), "family-blocks")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"], words))
            # An id can have several texts; only the one with this set counts.
            right = np.flatnonzero(np.array([_set_key(s) for s in found], np.int64) == batch["set_key"].to_numpy())
            columns = [batch[c].take(pa.array(right)) for c in ("component", "blocks", "set_key")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([found[i].tobytes() for i in right], pa.binary())], names=["component", "blocks", "set_key", "shingles"]
            )

    in_families, _ = split_by_keys(docs.select("doc_id", "text"), "doc_id", placed.select("set_id"))
    texts = in_families.join(placed, F.col("doc_id").eqNullSafe(F.col("set_id")))
    members = (
        texts.select("text", "component", "blocks", "set_key")
        .mapInArrow(shingles, "component long, blocks int, set_key long, shingles binary")
        .withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
        # A family larger than a block meets block against block; most families are one block.
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_key", "shingles")
    )

    def link(table: pa.Table) -> pa.Table:
        keys, at = np.unique(table["set_key"].to_numpy(), return_index=True)
        raw = table["shingles"]
        root = linked_groups([np.frombuffer(raw[int(i)].as_py(), np.uint64) for i in at], percent)
        return pa.table({"a": keys, "b": keys[root]})

    links = saved(members.groupBy("component", "i", "j").applyInArrow(link, "a long, b long"), "links")
    if not placed.where("blocks > 1").isEmpty():
        links = connected_components(links).select(F.col("node").alias("a"), F.col("component").alias("b"))

    # Only sets with copies or links need a name other than their document's own id. The names are
    # written before each join, so that a group with many members can be split over tasks.
    rooted = saved(distinct_sets.join(links.withColumnRenamed("a", "set_key"), "set_key", "left").select(
        "set_key", "set_id", "copies", F.coalesce("b", "set_key").alias("root")), "rooted-sets")
    shared = rooted.groupBy("root").agg(F.min("set_id").alias("smallest"), F.sum("copies").alias("rows")).where("rows > 1")
    named = saved(rooted.join(saved(shared, "groups"), "root").select("set_key", "smallest", F.lit(True).alias("grouped")), "named-sets")
    return summaries.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("grouped"), F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )
