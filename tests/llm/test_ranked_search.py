"""Ranked search against a plain ranking of all documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest

from lakewatch.llm import ranked_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_ranking(docs, items, count):
    """Every item against every document."""
    bags = [(i, Counter(terms(text))) for i, text in docs]
    filled, total = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    ranked = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            norm = 75 + 25 * sum(bag.values()) * filled // max(1, total)
            score = 0
            for term in terms(text):
                if tf := bag[term]:
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[term] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * norm))
            if score:
                scores.append((-score, doc is not None, doc))
        scores.sort(key=lambda s: s[:2] + (s[2] or 0,))
        ranked += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(scores[:count], 1)]
    return sorted(ranked, key=str)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    common = ["the", "of", "Ärger", "a1", "中文"]
    rare = ["".join(draw.choices("aeioulnrst", k=5)) for _ in range(60)]
    docs = [(i, " ".join(draw.choices(common, k=draw.randint(1, 30)) + draw.choices(rare, k=draw.randint(0, 20)))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(40)]  # copies tie
    docs += [(500, None), (501, ""), (502, "-- !!"), (None, docs[7][1]), (503, f"{rare[0].upper()} " * 20_000), (504, "x" * 50_000), (7, docs[7][1])]
    items = [(i, "-".join(draw.choices(common, k=6) + draw.choices(rare, k=6))) for i in range(12)]
    items += [(20, docs[7][1]), (21, None), (22, "?"), (23, "absent"), (24, "the The THE")]
    return docs, items


@pytest.mark.parametrize(("count", "tasks", "queries_at_once"), [(20, 1, 500), (3, 30, 5)])
def test_ranking_matches_a_plain_one(spark, texts, monkeypatch, count, tasks, queries_at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", queries_at_once)
    docs, items = texts
    table = spark.createDataFrame([(i, t, "x", "x") for i, t in docs], "doc_id long, text string, score string, block string")
    asked = spark.createDataFrame([(i, t, "x") for i, t in [*items, items[0]]], "item_id int, text string, rank string")
    found = ranked_search.search(table.repartition(tasks), asked, count)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, count)


def test_empty_tables_give_no_rows(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert ranked_search.search(docs.where("false"), items).collect() == []
    assert ranked_search.search(docs, items.where("false")).collect() == []
    assert ranked_search.search(docs.where("doc_id = 501"), items).collect() == []
