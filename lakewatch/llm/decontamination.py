"""Find benchmark items in documents by the q-gram lemma.

An item of n bytes that occurs with at most k edits shares at least n - q + 1 - k q of its q-grams
with the text, all on diagonals (text position minus item position) within k of each other. Shared
q-grams are counted in overlapping bands of diagonals; bands that reach the bound are verified by a
banded alignment of the whole item. The same holds for every passage of a few words in an item, so
a text that quotes part of an item is found too. Texts are compared in lower case, with every run of characters
other than letters and digits as one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.words import prefix_sums, slices, text_buffers

Q = 10
PASSAGE_WORDS = 8
_UNIT = re.compile(rb"[^ ]{1,24}")  # a word; text without spaces counts as words of 24 bytes
ITEM_BYTES_PER_PASS = 32 << 20  # items broadcast together; more items take more passes
_PLAIN = np.full(256, 32, dtype=np.uint8)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def normalised(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Comparable bytes, the position each came from, and the texts' new offsets."""
    plain = _PLAIN[data]
    keep = plain != 32
    keep[1:] |= keep[:-1]  # the first separator after a word stays
    at = np.flatnonzero(keep)
    return plain[at], at, np.searchsorted(at, bounds)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    sums, down = prefix_sums(data)
    return (sums[Q:] - sums[:-Q]) * down[: max(0, len(data) - Q + 1)] if len(data) >= Q else np.zeros(0, np.uint64)


def edit_budget(size: np.ndarray, edit_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Edits allowed in a string of ``size`` bytes, and the q-grams that it then shares at least."""
    edits = np.maximum(np.minimum((size * edit_share).astype(np.int64), (size - Q) // Q), 0)
    return edits, size - Q + 1 - edits * Q


def passages(item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all runs of PASSAGE_WORDS words in an item."""
    spans = np.array([m.span() for m in _UNIT.finditer(item.tobytes())], dtype=np.int64).reshape(-1, 2)
    first, last = spans[: max(0, len(spans) - PASSAGE_WORDS + 1), 0], spans[PASSAGE_WORDS - 1 :, 1]
    long = last - first >= Q
    return first[long], last[long]


def banded(text: np.ndarray, item: np.ndarray, diagonal: np.ndarray, place: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shared q-grams by overlapping bands of diagonals: (text, item, band) columns, the offsets of
    the bands' q-grams, and the q-grams' places in the item, in order."""
    band = diagonal // width
    rows = np.concatenate([np.stack([place, text, item, band]), np.stack([place, text, item, band - 1])], axis=1)
    rows = rows[:, np.lexsort(rows)]
    if not rows.shape[1]:
        return rows[1:], np.zeros(1, np.int64), rows[0]
    head = np.flatnonzero(np.append(True, (rows[1:, 1:] != rows[1:, :-1]).any(axis=0)))
    return rows[1:, head], np.append(head, rows.shape[1]), rows[0]


class ItemIndex:
    """The q-grams of a set of items, with each item's edit budget and q-gram bound."""

    def __init__(self, ids: list[int], texts: list[str], edit_share: float):
        found = [(i, normalised(d := np.frombuffer(t.encode(), np.uint8), np.array([0, len(d)]))[0]) for i, t in zip(ids, texts, strict=True)]
        found = [(i, d[:-1] if d[-1] == 32 else d) for i, d in found if len(d)]
        found = [(i, d) for i, d in found if len(d) >= Q]
        self.ids, self.items = [i for i, _ in found], [d for _, d in found]
        size = np.array([len(d) for d in self.items], dtype=np.int64)
        self.edit_share = edit_share
        self.edits, self.bound = edit_budget(size, edit_share)
        # Of an item's passages: the most edits and the fewest shared q-grams.
        self.part_edits, self.part_bound = np.zeros(len(size), np.int64), np.full(len(size), np.iinfo(np.int64).max)
        for i, item in enumerate(self.items):
            first, last = passages(item)
            if len(first):
                edits, bound = edit_budget(last - first, edit_share)
                self.part_edits[i], self.part_bound[i] = edits.max(), bound.min()
        grams = [gram_hashes(d) for d in self.items]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[hashes >> np.uint64(42)] = True

    def shared_grams(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, item, diagonal and place in the item of every q-gram that a text shares with an item."""
        grams = gram_hashes(data)
        at = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        low, high = np.searchsorted(self.hashes, grams[at]), np.searchsorted(self.hashes, grams[at], side="right")
        times = high - low
        at = np.repeat(at, times)
        entry = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        item, text = self.item[entry], np.searchsorted(bounds, at, side="right") - 1
        inside = at + Q <= bounds[text + 1]
        place = self.place[entry]
        return text[inside], item[inside], (at - place)[inside], place[inside]

    def occurrences(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of all places that hold an item or a passage of one."""
        shared = self.shared_grams(data, bounds)
        whole: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        groups, heads, _ = banded(*shared, self.edits[shared[1]] + 1)
        for t, i, b in groups[:, np.diff(heads) >= self.bound[groups[1]]].T.tolist():
            own, most = data[bounds[t] : bounds[t + 1]], int(self.edits[i])
            edits, start, end = align(self.items[i], own, b * (most + 1) - int(bounds[t]), most)
            known = whole.setdefault((t, i), [])
            if edits <= most and (not known or start >= known[-1][1]):
                known.append((start, end, edits))

        parts: dict[tuple[int, int], set[tuple[int, int, int, int, int]]] = {}
        groups, heads, places = banded(*shared, self.part_edits[shared[1]] + 1)
        for g in np.flatnonzero(np.diff(heads) >= self.part_bound[groups[1]]).tolist():
            t, i, b = groups[:, g].tolist()
            item, own, held = self.items[i], data[bounds[t] : bounds[t + 1]], places[heads[g] : heads[g + 1]]
            first, last = passages(item)
            budget, bound = edit_budget(last - first, self.edit_share)
            enough = np.searchsorted(held, last - Q, side="right") - np.searchsorted(held, first) >= bound
            diagonal = b * (int(self.part_edits[i]) + 1) - int(bounds[t])
            for p, q, most in zip(first[enough].tolist(), last[enough].tolist(), budget[enough].tolist(), strict=True):
                if any(s <= diagonal + p + most and diagonal + q - most <= e + 2 * most for s, e, _ in whole.get((t, i), ())):
                    continue
                edits, start, end = align(item[p:q], own, diagonal + p, int(self.part_edits[i]))
                if edits <= most:
                    parts.setdefault((t, i), set()).add((start, end, p, q, edits))
        found = [(*key, *place) for key, known in whole.items() for place in known]
        for (t, i), hits in parts.items():
            free = [h for h in sorted(hits) if not any(h[0] < e and s < h[1] for s, e, _ in whole.get((t, i), ()))]
            found += [(t, i, *place) for place in merged(free, self.items[i], data[bounds[t] : bounds[t + 1]])]
        return found


def merged(hits: list[tuple[int, int, int, int, int]], item: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and edits of the places that neighbouring passages form.

    ``hits`` are (start, end, start in the item, end in the item, edits) in order. Passages join
    when they follow each other in the item as in the text, up to a passage's length apart.
    """
    places: list[list[int]] = []
    for start, end, p, q, edits in hits:
        near = end - start
        last = places[-1] if places else None
        if last and start <= last[1] + near and last[2] <= p <= last[3] + near and abs((end - q) - (last[1] - last[3])) <= near:
            last[1], last[3], last[4] = max(last[1], end), max(last[3], q), -1
        else:
            places.append([start, end, p, q, edits])
    out = []
    for start, end, p, q, edits in places:
        if edits < 0:  # the edits between passages count too
            slack = abs((end - start) - (q - p)) + PASSAGE_WORDS
            edits = 0 if text[start:end].tobytes() == item[p:q].tobytes() else banded_alignment(item[p:q], text[:end], start - slack, 2 * slack)[0]
        out.append((start, end, edits))
    return out


def banded_alignment(item: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    The part starts between ``first`` and ``first + width``; the alignment stays on the diagonals
    from there. Positions outside the text never match.
    """
    offsets = np.arange(width + 1)
    cost = np.zeros(width + 1, dtype=np.int64)
    padded = np.zeros(len(item) + width + 1, dtype=np.int64) - 1
    low, high = max(first, 0), min(first + len(padded), len(text))
    if high > low:
        padded[low - first : high - first] = text[low:high]
    for i, byte in enumerate(item.tolist()):
        step = cost + (padded[i : i + width + 1] != byte)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - offsets) + offsets
    best = int(cost.argmin())
    return int(cost[best]), first + len(item) + best


def align(item: np.ndarray, text: np.ndarray, first: int, edits: int) -> tuple[int, int, int]:
    """Edits, start and end of the best occurrence whose diagonals start near ``first``."""
    for start in range(max(0, first), first + 2 * edits + 2):  # most occurrences are exact
        if text[start : start + len(item)].tobytes() == item.tobytes():
            return 0, start, start + len(item)
    found, end = banded_alignment(item, text, first - edits, 4 * edits + 2)
    if found > edits:
        return found, 0, 0
    end = min(end, len(text))
    _, length = banded_alignment(item[::-1], text[:end][::-1], -edits, 2 * edits)
    return found, max(0, end - length), end


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """Occurrences of benchmark items, or of parts of them, in documents.

    An item counts with up to ``edit_share`` edits per byte, and so does every passage of eight
    words in it; neighbouring passages form one place.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. Returns ``doc_id``, ``item_id``, ``start``, ``end`` (code points, end exclusive)
    and ``edits``, one row per place. Null or empty texts match nothing, nor do items under ten
    bytes after normalisation; repeated items and documents match once each. Items are broadcast in
    passes of bounded size.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES_PER_PASS
    schema = "doc_id long, item_id long, start long, end long, edits long"

    def search(part: DataFrame) -> DataFrame:
        rows = part.collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows], edit_share))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                data, bounds = text_buffers(batch["text"])
                for first, last in slices(bounds):
                    part = data[bounds[first] : bounds[last]]
                    plain, at, cuts = normalised(part, bounds[first : last + 1] - bounds[first])
                    for text, item, start, end, edits in index.value.occurrences(plain, cuts):
                        begin = bounds[first + text] - bounds[first]
                        places = [int(at[cuts[text] + start]), int(at[cuts[text] + end - 1]) + 1]
                        points = [int(((part[begin:p] & 0xC0) != 0x80).sum()) for p in places]
                        found.append((batch["doc_id"][first + text].as_py(), index.value.ids[item], *points, edits))
                columns = list(zip(*found, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "start", "end", "edits"])

        return docs.select("doc_id", "text").mapInArrow(scan, schema)

    parts = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p) for p in range(passes)]
    return reduce(DataFrame.union, map(search, parts))
