"""Vector codes against a plain version. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakewatch.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(rows, parts, entries, rounds):
    """Every vector against every entry, one by one."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if v and None not in v and all(map(math.isfinite, v))]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    firsts = list({kept[k][0]: k for k in sorted(range(len(kept)), key=lambda k: kept[k][:2], reverse=True)}.values())[::-1][:entries]
    books = [[cut[k][p] for k in firsts] for p in range(parts)]

    def nearest(vector):
        gaps = [[sum((a - b) ** 2 for a, b in zip(vector[p], entry, strict=True)) for entry in books[p]] for p in range(parts)]
        return [(g.index(min(g)), min(g)) for g in gaps]

    for _ in range(rounds):
        at = [nearest(v) for v in cut]
        books = [
            [
                [sum(x) // len(own) for x in zip(*own, strict=True)] if (own := [v[p] for v, a in zip(cut, at, strict=True) if a[p][0] == e]) else entry
                for e, entry in enumerate(books[p])
            ]
            for p in range(parts)
        ]
    at = [nearest(v) for v in cut]
    errors = [sum(e for _, e in a) for a in at]
    labels = [sum(e for e, k in zip(errors, kept, strict=True) if k[2] == label) for _, _, label in kept]
    return books, [(k[0], "".join(f"{c:02x}" for c, _ in a), e, total) for k, a, e, total in zip(kept, at, errors, labels, strict=True)]


@pytest.mark.parametrize(("count", "entries"), [(300, 20), (7, 20), (1, 4)])
def test_codes_match_a_plain_version(spark, count, entries):
    draw = np.random.default_rng(count)
    rows = [(count - i, draw.normal(0, 0.3, 8).tolist(), [None, 1, 1, 1, 2][i % 5], "x", "x") for i in range(count)]
    rows += [rows[-1][:2] + (7, "x", "x")] * (count > 7)  # a repeated row
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7]
    rows += [(-i, v, 1, "x", "x") for i, v in enumerate(odd, 1)]
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    books, wanted = plain_codes(rows, 4, entries, 2)
    found = vector_codes.train_codebooks(vectors, 4, entries, 2)
    assert found.tolist() == books
    coded = vector_codes.with_label_error(vector_codes.encode_vectors(vectors, found))
    assert sorted(map(tuple, coded.select("vec_id", "code", "error", "label_error").collect())) == sorted(wanted)


def test_an_empty_table_and_one_without_usable_vectors_have_no_codes(spark):
    for rows in ([], [(1, None, 1, "", ""), (2, [math.nan] * 8, 1, "", "")]):
        vectors = spark.createDataFrame(rows, SCHEMA)
        codebooks = vector_codes.train_codebooks(vectors, 4)
        assert vector_codes.with_label_error(vector_codes.encode_vectors(vectors, codebooks)).collect() == []


def test_codes_name_the_nearest_of_many_entries():
    draw = np.random.default_rng(2)
    vectors, books = draw.integers(-300, 300, (500, 12)), draw.integers(-300, 300, (3, 64, 4))
    gaps = ((vectors.reshape(500, 3, 1, 4) - books) ** 2).sum(axis=-1)
    codes, errors = vector_codes.nearest_entries(vectors, books)
    assert (codes == gaps.argmin(axis=-1)).all()
    assert (errors == gaps.min(axis=-1)).all()
