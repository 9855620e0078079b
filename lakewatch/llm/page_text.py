"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks. Each block has a hashed vector of its tag path
(tag names, classes and ids), a hashed vector of its words and a few counts. A bidirectional LSTM
reads the whole sequence, so every block is judged in the context of the page, and the blocks
labelled as main text are joined in page order.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.sampling import smallest_hashes
from lakewatch.llm.words import slices, text_buffers, word_hashes

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 16, 12
BLOCKS_AT_ONCE = 16_384  # blocks, padding included, that the labeller reads together

REPEATS = (0, 0, 3, 12, 40)  # how often a training page repeats a block of its main part

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]+)", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_UNREAD = frozenset(["head", "title", "select", "button"])

# Names of page parts that hold main text or surround it, used to label training pages.
MAIN_NAMES = ("article", "main", "content", "post", "entry", "story")
OTHER_NAMES = (
    "nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert", "banner", "cookie", "notice",
    "comment", "comments", "related", "share", "newsletter", "breadcrumb", "promo", "widget",
)


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(tag path, text, characters in links) of every text block, with references decoded.

    A block ends at any tag that is not inline. The path holds the names, classes and ids of the
    open elements.
    """
    blocks: list[tuple[tuple[str, ...], str, int]] = []
    path: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = in_link = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not any(tag in _UNREAD for tag, _ in path):
            blocks.append((tuple(n for _, names in path for n in names), text, linked))
        parts.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
            linked += (found.start() - at) * bool(in_link)
        at = found.end()
        if found[3] is None:
            continue
        tag, closing = found[3].lower(), found[2] == "/"
        if tag == "a":
            in_link = 0 if closing else 1
        if tag in _INLINE:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        if closing:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == tag:
                    del path[depth:]
                    break
        elif tag not in _EMPTY and not found[4].endswith("/"):
            if path and path[-1][0] == "p":  # a paragraph ends where the next block begins
                path.pop()
            names = [w.lower() for m in _NAMES.finditer(found[4]) for w in re.findall(r"[a-zA-Z]+", m[1])]
            path.append((tag, (tag, *names)))
    parts.append(page[at:])
    close()
    return blocks


def _slot(name: str, size: int) -> int:
    value = 5381
    for byte in name.encode():
        value = (value * 33 + byte) % 4294967291
    return value % size


class Features:
    """Block vectors; tag-path vectors are kept, since pages of a site share their paths."""

    def __init__(self) -> None:
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def path(self, names: tuple[str, ...]) -> np.ndarray:
        if names not in self.paths:
            if len(self.paths) > 20_000:
                self.paths.clear()
            vector = np.zeros(PATH_SIZE)
            vector[[_slot(n, PATH_SIZE) for n in names if n not in ("html", "body", "div")]] = 1
            self.paths[names] = vector
        return self.paths[names]

    def __call__(self, blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
        out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 3))
        data, bounds = text_buffers(pa.array([b[1] for b in blocks], pa.string()))
        for first, last in slices(bounds):
            hashes, at = word_hashes(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            owner = np.repeat(np.arange(last - first), np.diff(at))
            slots = owner * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(np.int64)
            counts = np.bincount(slots, minlength=(last - first) * WORD_SIZE).reshape(-1, WORD_SIZE)
            out[first:last, PATH_SIZE:-3] = 0.3 * counts / np.maximum(1, np.diff(at))[:, None]
        for row, (names, text, linked) in zip(out, blocks, strict=True):
            row[:PATH_SIZE] = self.path(names)
            row[-3:] = min(len(text), 1000) / 1000, linked / (len(text) + linked), text[-1:] in ".!?"
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One LSTM over (time, page, feature) inputs; padded steps keep the state."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def run(self, x: np.ndarray, live: np.ndarray, keep: bool = False) -> np.ndarray:
        steps, pages, _ = x.shape
        h = c = np.zeros((pages, HIDDEN))
        out, self.kept = np.zeros((steps, pages, HIDDEN)), []
        ahead = x @ self.weights[: x.shape[2]] + self.weights[-1]
        for t in range(steps):
            gates = ahead[t] + h @ self.weights[x.shape[2] : -1]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = f * c + i * g
            squashed = np.tanh(new)
            if keep:
                self.kept.append((h, c, i, f, o, g, squashed))
            on = live[t][:, None]
            h, c = np.where(on, o * squashed, h), np.where(on, new, c)
            out[t] = h
        return out

    def slope(self, x: np.ndarray, live: np.ndarray, d_out: np.ndarray) -> np.ndarray:
        """Gradient of the weights by backpropagation through time."""
        total, inputs = np.zeros_like(self.weights), x.shape[2]
        dh = dc = np.zeros(d_out.shape[1:])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed = self.kept[t]
            on = live[t][:, None]
            dh = dh + d_out[t]
            d_state = np.where(on, dh * o * (1 - squashed**2) + dc, 0)
            d_gates = np.concatenate([d_state * g * i * (1 - i), d_state * c * f * (1 - f), np.where(on, dh, 0) * squashed * o * (1 - o), d_state * i * (1 - g**2)], axis=1)
            total[:inputs] += x[t].T @ d_gates
            total[inputs:-1] += h.T @ d_gates
            total[-1] += d_gates.sum(axis=0)
            dh = np.where(on, 0, dh) + d_gates @ self.weights[inputs:-1].T
            dc = np.where(on, d_state * f, dc)
        return total


class BlockLabeller:
    """Forward and backward LSTM with a logistic output for each block."""

    def __init__(self, inputs: int = PATH_SIZE + WORD_SIZE + 3, seed: int = 3):
        draw = np.random.default_rng(seed)
        shape = (inputs + HIDDEN + 1, 4 * HIDDEN)
        self.weights = [draw.normal(0, 0.15, shape), draw.normal(0, 0.15, shape), draw.normal(0, 0.15, (2 * HIDDEN + 1, 1))]

    @staticmethod
    def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, pages))
        x, live = np.zeros((longest, len(pages), pages[0].shape[1])), np.zeros((longest, len(pages)), bool)
        for k, page in enumerate(pages):
            x[: len(page), k], live[: len(page), k] = page, True
        return x, live

    def _both(self, x: np.ndarray, live: np.ndarray, keep: bool = False) -> tuple[np.ndarray, Direction, Direction]:
        ahead, behind = Direction(self.weights[0]), Direction(self.weights[1])
        states = [ahead.run(x, live, keep), behind.run(x[::-1], live[::-1], keep)[::-1], np.ones((*live.shape, 1))]
        return np.concatenate(states, axis=2), ahead, behind

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of main text for each block of each page, pages of like length together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            # From the longest page on, so that none of them is padded past BLOCKS_AT_ONCE in all.
            room = max(1, BLOCKS_AT_ONCE // len(pages[order[-1]]))
            chosen, order = order[-room:], order[:-room]
            x, live = self.padded([pages[k] for k in chosen])
            chance = _sigmoid(self._both(x, live)[0] @ self.weights[2])[:, :, 0]
            for column, k in enumerate(chosen):
                out[k] = chance[: len(pages[k]), column]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 70, rate: float = 0.03) -> None:
        """Full-batch Adam on the cross-entropy of all blocks."""
        x, live = self.padded(pages)
        truth, _ = self.padded([y[:, None] for y in labels])
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, rounds + 1):
            states, ahead, behind = self._both(x, live, keep=True)
            error = np.where(live[:, :, None], _sigmoid(states @ self.weights[2]) - truth, 0) / live.sum()
            d_states = error @ self.weights[2][:-1].T
            slopes = [
                ahead.slope(x, live, d_states[:, :, :HIDDEN]),
                behind.slope(x[::-1], live[::-1], d_states[::-1, :, HIDDEN:]),
                np.einsum("tpi,tpo->io", states, error),
            ]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)


def named_label(names: tuple[str, ...]) -> bool | None:
    """Whether the innermost telling name on a tag path stands for main text; None without one."""
    for name in reversed(names):
        if name in OTHER_NAMES:
            return False
        if name in MAIN_NAMES:
            return True
    return None


def train_labeller(pages: list[str], copies: int = 3, seed: int = 5) -> BlockLabeller:
    """Fit a labeller on pages whose tag paths name their parts.

    Each page is also learnt in variants with the telling names exchanged for others of the same
    meaning, so that the labeller knows parts that the sample lacks.
    """
    draw, vectors, inputs, labels = np.random.default_rng(seed), Features(), [], []
    for page in pages:
        blocks = page_blocks(page)
        truth = np.array([float(named_label(names) or False) for names, _, _ in blocks])
        if not truth.any() or len(blocks) > 60:  # long pages would only lengthen the recursion
            continue
        for copy in range(copies):
            swap = {n: str(draw.choice(MAIN_NAMES)) for n in MAIN_NAMES} | {n: str(draw.choice(OTHER_NAMES)) for n in OTHER_NAMES}
            renamed = [(tuple(swap.get(n, n) if copy else n for n in names), text, linked) for names, text, linked in blocks]
            answer = truth.tolist()
            for _ in range(3 * (copy > 0)):  # running text in other parts, beside or inside the main one
                k = int(draw.integers(len(renamed)))
                part = (*renamed[k][0], str(draw.choice(OTHER_NAMES)), "p")
                at = int(draw.integers(k, len(renamed))) + 1
                renamed.insert(at, (part, renamed[k][1], 0))
                answer.insert(at, 0.0)
            # A main part of any length: one of its blocks comes again and again.
            k, again = int(draw.choice(np.flatnonzero(answer))), int(draw.choice(REPEATS)) * (copy > 0)
            renamed[k:k], answer[k:k] = [renamed[k]] * again, [1.0] * again
            inputs.append(vectors(renamed))
            labels.append(np.array(answer))
    model = BlockLabeller()
    if inputs:
        model.fit(inputs, labels)
    return model


def fit_on_pages(pages: DataFrame, sample_size: int = 120) -> BlockLabeller:
    """Train on up to ``sample_size`` pages that name their main part, smallest hashes first."""
    named = pages.where(F.col("html").rlike("(?i)<(article|main)\\b") & (F.length("html") < 20_000))
    rows = smallest_hashes(named.select("html"), "html", sample_size).collect()
    return train_labeller([r.html for r in rows])


def page_groups(pages: pa.Array) -> Iterator[list[list]]:
    """Blocks of successive pages, in groups of about BLOCKS_AT_ONCE blocks or one longer page."""
    held, size = [], 0
    for page in pages:
        held.append(page_blocks(page.as_py() or ""))
        size += len(held[-1])
        if size >= BLOCKS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def extract_main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every row of ``pages``.

    White space inside a block is one space and blocks are joined by a line feed. A null or empty
    page, or one without main text, gets an empty string.
    """
    kept, weights = pages.drop("text"), model.weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, vectors = BlockLabeller(), Features()
        own.weights = weights
        for batch in batches:
            texts: list[str] = []
            for blocks in page_groups(batch["html"]):
                chances = own.predict([vectors(b) for b in blocks])
                texts += ["\n".join(t for (_, t, _), p in zip(b, c, strict=True) if p > 0.5) for b, c in zip(blocks, chances, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return kept.mapInArrow(extract, kept.withColumn("text", F.lit("")).schema)
