"""Hidden Markov language model over words, trained and applied on Spark.

A word belongs to one of a fixed number of classes by its hash. Hidden states emit classes, and a
class emits its words in proportion to their counts. So the state tables have a fixed size, while
the word counts grow with the corpus and stay in a distributed table. Expected counts of Baum-Welch
are summed across partitions; a scaled forward recursion gives the exact likelihood of a whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.sampling import smallest_hashes
from lakewatch.llm.storage import saved
from lakewatch.llm.words import slices, text_buffers, word_hashes

CLASSES = 4096
END = CLASSES  # class of the token that closes a text
END_WORD = -1  # its key among the word counts
STRETCH = 64  # tokens between restarts of the recursion in training
SLICE = 4 << 20
INTERNAL = ("_row", "_n_tokens", "_common", "_count_log", "_state_log", "_rare")  # columns between the passes
MOST_COMMON = 1_000_000  # words whose counts are broadcast; the rest are joined


def token_stream(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of whole texts: the first text's index, word keys with an end after each text, and
    the offsets of the texts in them."""
    data, bounds = text_buffers(column)
    for first, last in slices(bounds, SLICE):
        hashes, at = word_hashes(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        keys = np.full(len(hashes) + last - first, END_WORD, dtype=np.int64)
        keys[np.arange(len(hashes)) + np.repeat(np.arange(last - first), np.diff(at))] = (hashes >> np.uint64(1)).astype(np.int64)
        yield first, keys, at + np.arange(last - first + 1)


def classes_of(keys: np.ndarray) -> np.ndarray:
    return np.where(keys == END_WORD, END, keys % CLASSES)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` keys and their counts ``n`` over all of ``texts``, summed per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(keys, return_counts=True) for _, keys, _ in token_stream(batch["text"])]
            if parts:
                words, where = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
                sums = np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(sums)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class StateTables:
    """Start, transition and class-emission probabilities of the hidden states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit  # emit: (class, state)

    @staticmethod
    def from_counts(counts: np.ndarray, states: int) -> StateTables:
        start, move, emit = np.split(counts, [states, states + states * states])
        start, move, emit = start + 0.1, move.reshape(states, states) + 0.1, emit.reshape(-1, states) + 0.1
        return StateTables(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def expected_counts(self, classes: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of a token stream, taken in stretches side by side.

        Each stretch begins with the last token of the one before, so that every transition counts
        once. That token counts there only; inside a text it starts from the states' long-run shares.
        """
        states, padding = len(self.start), -len(classes) % STRETCH
        steps = np.append(classes, np.full(padding, END)).reshape(-1, STRETCH).T
        live = np.append(np.ones(len(classes), bool), np.zeros(padding, bool)).reshape(-1, STRETCH).T
        usual = np.linalg.matrix_power(self.move, 64)[0]
        before, earlier = (np.append(END, classes[STRETCH - k : -1 : STRETCH])[: steps.shape[1]] for k in (1, 2))
        steps, live = np.vstack([before, steps]), np.vstack([np.zeros(len(before), bool), live])
        ahead, scale = np.zeros((*steps.shape, states)), np.zeros(steps.shape)
        ready = np.where((earlier == END)[:, None], self.start, usual)
        for t in range(STRETCH + 1):
            value = ready * self.emit[steps[t]]
            scale[t] = value.sum(axis=1)
            ahead[t] = value / scale[t][:, None]
            ready = np.where((steps[t] == END)[:, None], self.start, ahead[t] @ self.move)
        share = np.zeros_like(ahead)
        behind = np.ones((steps.shape[1], states))
        moved = np.zeros((states, states))
        for t in range(STRETCH, -1, -1):
            share[t] = ahead[t] * behind * live[t][:, None]
            if t:
                onward = self.emit[steps[t]] * behind / scale[t][:, None]
                ended = (steps[t - 1] == END)[:, None]
                moved += np.where(ended | ~live[t][:, None], 0, ahead[t - 1]).T @ onward
                behind = np.where(ended, 1.0, onward @ self.move.T)
        opening = np.vstack([np.zeros(len(before), bool), steps[:-1] == END])
        flat, where = share.reshape(-1, states), steps.ravel()
        emitted = np.stack([np.bincount(where, flat[:, s], CLASSES + 1) for s in range(states)], axis=1)
        return np.concatenate([share[opening].sum(axis=0), (moved * self.move).ravel(), emitted.ravel()])

    def log_likelihoods(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each whole text's classes, longest texts first in step."""
        sizes = np.diff(at)
        order = np.argsort(-sizes, kind="stable")
        starts, total = at[:-1][order], np.zeros(len(order))
        running = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
        ready = np.broadcast_to(self.start, (len(order), len(self.start)))
        for t, n in enumerate(running.tolist()):
            value = ready[:n] * self.emit[classes[starts[:n] + t]]
            scale = value.sum(axis=1)
            total[:n] += np.log(scale)
            ready = (value / scale[:, None]) @ self.move
        out = np.zeros(len(order))
        out[order] = total
        return out


def first_tables(texts: DataFrame, states: int, sample_size: int = 400, rounds: int = 25, seed: int = 1) -> StateTables:
    """A starting point for training: Baum-Welch on a few texts, from random tables."""
    rows = texts.where(F.length("text").between(200, 20_000)).select("text")
    rows = smallest_hashes(rows, "text", sample_size).toArrow()
    draw = np.random.default_rng(seed)
    tables = StateTables.from_counts(draw.random(states + states * states + states * (CLASSES + 1)), states)
    tables.move = 0.9 * np.eye(states) + 0.1 * tables.move
    streams = [classes_of(keys) for _, keys, _ in token_stream(rows["text"])]
    for _ in range(rounds if streams else 0):
        tables = StateTables.from_counts(np.sum([tables.expected_counts(s) for s in streams], axis=0), states)
    return tables


def baum_welch_step(texts: DataFrame, tables: StateTables) -> StateTables:
    """One round of training on every text; each task sends its summed expected counts."""
    shared, states = texts.sparkSession.sparkContext.broadcast(tables), len(tables.start)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(states + states * states + states * (CLASSES + 1))
        for batch in batches:
            for _, keys, _ in token_stream(batch["text"]):
                total += shared.value.expected_counts(classes_of(keys))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "n"])

    sums = texts.select("text").mapInArrow(expect, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(states + states * states + states * (CLASSES + 1))
    counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return StateTables.from_counts(counts, states)


def score_texts(docs: DataFrame, training: DataFrame, states: int = 8, rounds: int = 2) -> DataFrame:
    """Score every text of ``docs`` with a model learnt from all texts of ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word counts) and ``score`` (log10 probability
    under the hidden Markov model). A null text is empty: its end alone is scored. Without training
    texts every word is unknown. Only ``text`` is read; repeated rows are scored alike.
    """
    spark = docs.sparkSession
    counts = saved(count_words(training), "word-counts")
    by_class = counts.groupBy(F.when(F.col("word") == END_WORD, END).otherwise(F.col("word") % CLASSES).alias("c"))
    sizes = by_class.agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow()
    tokens, distinct = sum(sizes["n"].to_pylist()), sum(sizes["v"].to_pylist())
    class_total = np.ones(CLASSES + 1)
    class_total[sizes["c"].to_numpy()] += sizes["n"].to_numpy() + sizes["v"].to_numpy()

    # The lowest count that keeps the broadcast words within their bound.
    steps = counts.groupBy(F.ceil(F.log2("n")).cast("int").alias("step")).count().orderBy(F.desc("step")).collect()
    bar, held = 1 << 62, 0
    for row in steps:
        held += row["count"]
        if held > MOST_COMMON:
            break
        bar = (1 << (row.step - 1)) + 1 if row.step else 1
    common = counts.where(F.col("n") >= bar).toArrow()
    order = np.argsort(common["word"].to_numpy())
    tables = first_tables(training, states)
    for _ in range(rounds):
        tables = baum_welch_step(training, tables)
    shared = spark.sparkContext.broadcast((common["word"].to_numpy()[order], common["n"].to_numpy()[order], tables, np.log10(class_total)))
    kept = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, times, own, class_log = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for _, keys, at in token_stream(batch["text"]):
                classes = classes_of(keys)
                place = np.minimum(np.searchsorted(words, keys), max(0, len(words) - 1))
                known = words[place] == keys if len(words) else np.zeros(len(keys), bool)
                seen = np.where(known, times[place], 0) if len(words) else np.zeros(len(keys))
                sums = [np.add.reduceat(x, at[:-1]) for x in (known.astype(np.int64), np.log10(seen + 1), class_log[classes])]
                rare = np.append(0, np.cumsum(~known))[at]
                left = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(keys[~known]))
                for column, value in zip(columns, (np.diff(at), sums[0], sums[1], own.log_likelihoods(classes, at) / np.log(10) - sums[2], left), strict=True):
                    column.append(value)
            arrays = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(columns[:4], (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)]
            rare_words = pa.concat_arrays(columns[4]) if columns[4] else pa.array([], pa.list_(pa.int64()))
            ids = pa.array(np.arange(row, row + len(batch)), pa.int64())
            row += len(batch)
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, ids, *arrays, rare_words], names=[*[n for n in batch.schema.names if n != "text"], *INTERNAL])

    extra = ", ".join(f"{n} {kind}" for n, kind in zip(INTERNAL, ("long", "long", "long", "double", "double", "array<long>"), strict=True))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"), extra])
    scored = saved(kept.mapInArrow(score, schema), "scored-texts")
    rare = (
        scored.select("_row", F.explode("_rare").alias("word")).join(counts.where(F.col("n") < bar), "word")
        .groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_more_log"))
    )
    count_log = F.col("_count_log") + F.coalesce("_more_log", F.lit(0.0))
    names = [n for n in kept.columns if n != "text"]
    return scored.join(rare, "_row", "left").select(
        *names, F.col("_n_tokens").alias("n_tokens"), (F.col("_common") + F.coalesce("_more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (count_log - F.col("_n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"), (count_log + F.col("_state_log")).alias("score"),
    )
