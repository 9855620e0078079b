"""Find personal data: pattern rules, and a semi-Markov conditional random field over whole spans.

The rules take the leftmost matches of each kind. They miss values that stand next to each other,
such as a phone number followed by a card number, because a greedy match runs across both. The
random field scores whole candidate segments instead, by features of the complete span, and a
dynamic program chooses all boundaries and kinds of a passage together. It adds spans to those of
the rules and removes none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lakewatch.llm.sampling import smallest_hashes

KINDS = ("email", "ip", "card", "phone")
LONGEST = 15  # tokens in a span
TOKENS_AT_ONCE = 400  # starts whose segment features are held together

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Neighbouring words that hold a digit or an at sign, taken together.
_PASSAGE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:[\x20\t]{1,2}+[^\s0-9@]*+[0-9@]\S*+)*+")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|[^\w\s]|.", re.DOTALL)


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    return 12 <= len(d := digits_of(text)) <= 19 and passes_luhn(d)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all rule matches in order."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((start, 0, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def span_features(text: str, start: int, end: int) -> list[float]:
    """Features of one whole candidate span and the characters around it."""
    span = text[start:end]
    digits = digits_of(span)
    n = len(digits)
    groups = re.findall(r"[0-9]+", span)
    inner = set(re.sub(r"[0-9]", "", span))
    at = span.count("@")
    cut_left = start > 0 and text[start - 1].isalnum() and span[0].isalnum()
    cut_right = end < len(text) and text[end].isalnum() and span[-1].isalnum()
    dotted = len(groups) == 4 and inner == {"."}
    spaced = any(c.isspace() for c in span)
    local, _, domain = span.partition("@")
    return [
        1.0,
        float(cut_left or cut_right),
        float(start > 0 and text[start - 1] in "+-._%@"),
        float(end + 1 < len(text) and text[end] in "-.@" and text[end + 1].isalnum()),
        float(at == 1),
        float(at == 1 and not spaced and "." in domain and set(local) <= _LOCAL),
        float(at == 0 and any(c.isalpha() for c in span)),
        float(dotted),
        float(dotted and _is_ip(span)),
        float(12 <= n <= 19 and inner <= {" ", "-"}),
        float(12 <= n <= 19 and inner <= {" ", "-"} and passes_luhn(digits)),
        float(12 <= n <= 19 and not passes_luhn(digits)),
        float(len({len(g) for g in groups[:-1]}) <= 1),
        float(span[0] == "+"),
        float(span[0] == "+" and 9 <= n <= 15 and inner <= set("+ ().-")),
        float(9 <= n <= 12 and len(groups) >= 3),
        float(n > 15),
        float(n < 8),
        len(groups) / 4,
        float(max(map(len, groups), default=0) > 6),
    ]


def token_edges(text: str) -> list[int]:
    return [0, *(m.end() for m in _TOKEN.finditer(text))]


def passage_segments(text: str, edges: list[int], first: int, last: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Candidate segments (first and last edge) that start at the edges ``first`` to ``last``, end
    exclusive, and their features. They may end past ``last``."""
    found, features = [], []
    for i in range(first, min(last, len(edges) - 1)):
        head = text[edges[i]]
        if not (head.isalnum() or head in "+("):
            continue
        for j in range(i + 1, min(i + LONGEST, len(edges) - 1) + 1):
            span = text[edges[i] : edges[j]]
            if "\n" in span:
                break
            if span[-1].isalnum() and ("@" in span or sum("0" <= c <= "9" for c in span) >= 4):
                found.append((i, j))
                features.append(span_features(text, edges[i], edges[j]))
    return found, np.array(features)


def best_segments(tokens: int, scored: Iterable[tuple[list[tuple[int, int]], np.ndarray]]) -> list[tuple[int, int, int]]:
    """The highest-scoring set of non-overlapping (segment, kind) choices; other tokens score 0.

    ``scored`` gives segments by their start, piece by piece, with a score for each kind. Only the
    best way to reach each edge is held.
    """
    best, came = [0.0] + [-np.inf] * tokens, [None] * (tokens + 1)
    at = 0

    def advance(to: int) -> None:
        nonlocal at
        while at < to:
            at += 1
            if best[at - 1] >= best[at]:
                best[at], came[at] = best[at - 1], None

    for segments, scores in scored:
        if segments:
            for (i, j), kind, score in zip(segments, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist(), strict=True):
                advance(i)
                if best[i] + score > best[j]:
                    best[j], came[j] = best[i] + score, (i, kind)
    advance(tokens)
    out, j = [], tokens
    while j > 0:
        if came[j] is None:
            j -= 1
        else:
            i, kind = came[j]
            out.append((i, j, kind))
            j = i
    return out[::-1]


class SpanModel:
    """Weights of the random field, one column for each kind."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def _scored(self, text: str, edges: list[int]) -> Iterator[tuple[list[tuple[int, int]], np.ndarray]]:
        for k in range(0, len(edges) - 1, TOKENS_AT_ONCE):
            segments, features = passage_segments(text, edges, k, k + TOKENS_AT_ONCE)
            yield segments, features @ self.weights if segments else features

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        found = []
        for passage in _PASSAGE.finditer(text):
            if passage.end() - passage.start() < 7:
                continue
            edges = token_edges(passage[0])
            chosen = best_segments(len(edges) - 1, self._scored(passage[0], edges))
            found += [(passage.start() + edges[i], kind, passage.start() + edges[j]) for i, j, kind in chosen]
        return found


def train_span_model(examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 60, rate: float = 0.5) -> SpanModel:
    """Maximise the conditional likelihood of the examples' (start, kind, end) spans.

    The partition function sums over all segmentations of a passage by a forward and a backward
    pass; the gradient is observed minus expected span features.
    """
    data = []
    for text, spans in examples:
        edges = token_edges(text)
        segments, features = passage_segments(text, edges, 0, len(edges))
        places = {e: i for i, e in enumerate(edges)}
        wanted = {(places.get(s), places.get(e)): kind for s, kind, e in spans}
        if segments:
            truth = np.zeros((len(segments), len(KINDS)))
            for k, segment in enumerate(segments):
                if segment in wanted:
                    truth[k, wanted[segment]] = 1
            data.append((len(edges) - 1, segments, features, truth))
    width = data[0][2].shape[1] if data else len(span_features("0", 0, 1))
    weights, speed = np.zeros((width, len(KINDS))), np.full((width, len(KINDS)), 1e-6)
    weights[0] = -1.0
    for _ in range(rounds if data else 0):
        slope = -0.001 * len(data) * weights
        for tokens, segments, features, truth in data:
            scores = features @ weights
            total = np.logaddexp.reduce(scores, axis=1)
            ahead, behind = np.zeros(tokens + 1), np.zeros(tokens + 1)
            at = 0
            by_end = sorted(range(len(segments)), key=lambda k: segments[k][1])
            for j in range(1, tokens + 1):
                terms = [ahead[j - 1]]
                while at < len(by_end) and segments[by_end[at]][1] == j:
                    terms.append(ahead[segments[by_end[at]][0]] + total[by_end[at]])
                    at += 1
                ahead[j] = np.logaddexp.reduce(terms) if len(terms) > 1 else terms[0]
            at = len(segments) - 1
            for i in range(tokens - 1, -1, -1):
                terms = [behind[i + 1]]
                while at >= 0 and segments[at][0] == i:
                    terms.append(behind[segments[at][1]] + total[at])
                    at -= 1
                behind[i] = np.logaddexp.reduce(terms) if len(terms) > 1 else terms[0]
            first, last = np.array(segments).T
            chance = np.exp(scores + (ahead[first] + behind[last] - ahead[tokens])[:, None])
            slope += features.T @ (truth - chance)
        speed += slope**2
        weights += rate * slope / np.sqrt(speed)
    return SpanModel(weights)


def training_passages(texts: list[str], seed: int = 7) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Examples from the rules' own matches: passages as found, and matches put side by side.

    The second sort shows the model where one value ends and the next begins.
    """
    values: list[list[str]] = [[] for _ in KINDS]
    examples = []
    for text in texts:
        spans = rule_spans(text)
        for start, kind, end in spans:
            values[kind].append(text[start:end])
        for passage in _PASSAGE.finditer(text):
            inside = [(s - passage.start(), k, e - passage.start()) for s, k, e in spans if s >= passage.start() and e <= passage.end()]
            alone = not inside and not any(c.isspace() for c in passage[0])
            if len(passage[0]) < 80 and (len(inside) == 1 or alone):
                examples.append((passage[0], inside))
    draw = np.random.default_rng(seed)
    examples = [examples[i] for i in draw.permutation(len(examples))[:300]]
    held = [k for k in range(len(KINDS)) if values[k]]
    for _ in range(200 if held else 0):
        text, spans = "", []
        for kind in draw.choice(held, draw.integers(2, 4)).tolist():
            value = values[kind][draw.integers(len(values[kind]))]
            spans.append((len(text), kind, len(text) + len(value)))
            text += value + " "
        examples.append((text[:-1], spans))
    return examples


def fit_on_documents(docs: DataFrame, sample_size: int = 2000) -> SpanModel:
    """Train on up to ``sample_size`` documents with a digit or an at sign, smallest hashes first.

    The sample is bounded because the weights are few and the rules supply the labels.
    """
    some = docs.where(F.col("text").rlike("[0-9]{4}|@")).select("text")
    passages = F.expr(r"regexp_extract_all(text, '(?<!\\S)(?:[^\\s0-9@]*+[0-9@]\\S*+[ ]?)++', 0)")
    rows = smallest_hashes(some, "text", sample_size).select(passages.alias("found")).collect()
    return train_span_model(training_passages([p for r in rows for p in r.found if len(p) < 1000]))


def private_spans(text: str, model: SpanModel) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The rules' spans, and the model's spans that overlap none of them."""
    base, added = rule_spans(text), []
    for start, kind, end in model.spans(text):
        if not any(s < end and start < e for s, _, e in base):
            added.append((start, kind, end))
    return base, added


def find_private_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``private_spans`` to every row: structs of ``kind``, ``start``, ``end`` and ``by_rule``.

    Only ``text`` is read, to its end; offsets are code points, end exclusive. Null and empty texts
    get an empty list. Spans come by start, then by kind in the order of ``KINDS``.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))
    kept = docs.drop("private_spans")
    weights = model.weights

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, hint = SpanModel(weights), re.compile("[0-9@]")
        for batch in batches:
            column = []
            for value in batch["text"]:
                text = value.as_py() or ""
                base, added = private_spans(text, own) if hint.search(text) else ([], [])
                spans = sorted([(*s, True) for s in base] + [(*s, False) for s in added])
                column.append([{"kind": KINDS[k], "start": s, "end": e, "by_rule": r} for s, k, e, r in spans])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(column, kind)], names=[*batch.schema.names, "private_spans"])

    extra = from_arrow_schema(pa.schema([("private_spans", kind)])).fields
    return kept.mapInArrow(find, StructType([*kept.schema.fields, *extra]))


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Replace (start, end, kind) spans by their kind in brackets; overlapping spans merge."""
    out, done = [], 0
    for start, end, kind in sorted(spans):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_private_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    weights = model.weights

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, hint = SpanModel(weights), re.compile("[0-9@]")
        for batch in batches:
            texts = batch["text"].to_pylist()
            for i, text in enumerate(texts):
                if text and hint.search(text):
                    base, added = private_spans(text, own)
                    texts[i] = redact(text, [(s, e, KINDS[k]) for s, k, e in base + added])
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(clean, docs.schema)
