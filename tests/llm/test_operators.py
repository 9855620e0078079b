"""Operators for training data on small tables, against plain versions or exact round trips.

All texts, pages, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from lakewatch.llm import archives, decontamination, language, licences, markov_model, near_duplicates, neighbours, packing, page_text, private_data
from lakewatch.llm.key_filter import split_by_keys
from lakewatch.llm.storage import new_folder

DOCS = "doc_id long, text string, score string, row string"


def words(seed: int, n: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list("aeioulnrst"), draw.integers(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 120)
    rows = [(i, " ".join([*base[:i], f"changed{i}", *base[i + 1 :]])) for i in range(1, 13)]
    rows += [(20, " ".join(base)), (21, " ".join(base)), (22, " ".join(words(2, 90))), (22, " ".join(words(2, 90)))]
    rows += [(30, None), (31, ""), (32, " \n\t"), (33, "two words"), (34, "Two  words"), (35, "x" * 30_000), (None, "no id here at all")]
    rows += [(40 + i, " ".join(words(50 + i, 8 + i % 3))) for i in range(20)]
    return spark.createDataFrame([(i, t, "taken", "taken") for i, t in rows], DOCS).repartition(3)


def plain_components(rows, n, percent):
    """Every pair compared."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    return sorted((len(s), sorted(str(rows[k][0]) for k in range(len(rows)) if group[k] == g)) for s, g in zip(sets, group, strict=True))


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (1, 80)])
def test_near_duplicates_match_every_pair_compared(docs, n, percent):
    found = near_duplicates.near_duplicate_components(docs, n, percent).collect()
    groups: dict = {}
    for k, r in enumerate(found):
        groups.setdefault((r.component_id, r.n_shingles > 0 or k), []).append(str(r.doc_id))
    got = sorted((r.n_shingles, sorted(groups[r.component_id, r.n_shingles > 0 or k])) for k, r in enumerate(found))
    assert got == plain_components([(r.doc_id, r.text) for r in docs.collect()], n, percent)


def test_keys_split_over_many_ranges_link_the_same_sets(docs):
    edges = [
        near_duplicates.connected_components(near_duplicates._candidate_edges(docs, 1, 80, ranges)).orderBy("node").collect()
        for ranges in (1, 50)
    ]
    assert edges[0] == edges[1] != []


def test_stars_connect_the_same_nodes_with_fewest_edges():
    draw = np.random.default_rng(3)
    for nodes, edges in ((5, 0), (10, 6), (200, 150), (300, 2000)):
        a, b = draw.integers(-nodes, nodes, (2, edges))
        group = {n: n for n in range(-nodes, nodes)}
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            low, high = sorted((group[x], group[y]))
            group = {n: low if g == high else g for n, g in group.items()}
        found = near_duplicates.stars(a, b)
        assert dict(zip(*(f.tolist() for f in found), strict=True)) == {n: g for n, g in group.items() if n != g}


def test_linked_sets_share_a_key_and_groups_match_every_pair_compared():
    draw = np.random.default_rng(6)
    sets = []
    for size in [*range(1, 60), 90, 200, 700, 3000]:
        base = draw.integers(0, 2**64, size, dtype=np.uint64)
        for changed in (0, size // 9, size // 9, size // 5):
            other = base.copy()
            other[draw.permutation(size)[:changed]] = draw.integers(0, 2**64, changed, dtype=np.uint64)
            sets.append(np.unique(other[: size - int(draw.integers(0, 1 + size // 20))]))
    for percent in (80, 85):
        plan, group = near_duplicates.scheme(percent), list(range(len(sets)))
        common = np.sort(draw.permutation(np.unique(np.concatenate(sets)))[:4000])  # any choice keeps the links
        keys = [set(plan.keys(s).tolist()) for s in sets]
        rare_keys = [set(plan.keys(s, common).tolist()) for s in sets]
        assert all(max(len(k), len(r)) <= plan.most_keys(len(s)) for k, r, s in zip(keys, rare_keys, sets, strict=True))
        for i in range(len(sets)):
            for j in range(i):
                common = len(np.intersect1d(sets[i], sets[j]))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    assert keys[i] & keys[j]
                    assert rare_keys[i] & rare_keys[j]
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
        assert near_duplicates.linked_groups(sets, percent).tolist() == group


def test_nearest_neighbours_reach_the_plain_search(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1500, 16)).astype(np.float32) * draw.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).toPandas()
    assert found.query_id.nunique() == 75 and (found.groupby("query_id").size() == 20).all()
    exact, right = vectors.astype(float), 0
    for query, own in found.groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        right += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & set(own.vec_id))
        assert np.allclose(own.sort_values("rank").score, exact[own.sort_values("rank").vec_id] @ exact[query])
    assert right >= 0.9 * 75 * 20


def test_nearest_neighbours_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 20)  # 600 lists
    vectors = np.random.default_rng(5).normal(size=(12_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 40 = 0"), 20).toPandas()
    scores = vectors[::40] @ vectors.T
    scores[np.arange(300), np.arange(300) * 40] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :20]
    right = sum(len(set(nearest[q // 40]) & set(own.vec_id)) for q, own in found.groupby("query_id"))
    assert right >= 0.9 * 300 * 20


def test_benchmark_items_are_found_with_few_edits(spark):
    item, other = " ".join(words(7, 40)), " ".join(words(8, 40))
    texts = [f"Before. {item.upper()}! After", item[:60] + "#" + item[62:], " ".join(words(9, 200)), None, "é" * 50 + " " + item, item[: len(item) // 2]]
    changed = item.split()
    changed[10] = changed[20] = changed[30] = "otherwise"
    texts += [" ".join(changed), "Start " + " ".join(item.split()[25:]), " ".join(item.split()[:6]), f"{item} and {item}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, other), (3, None), (4, "tiny")], "item_id long, text string")
    rows = decontamination.find_benchmark_items(docs, items).collect()
    found = {r.doc_id: r for r in rows}
    assert sorted(r.doc_id for r in rows) == [0, 1, 4, 5, 6, 7, 9, 9] and {r.item_id for r in found.values()} == {1}
    assert texts[4][found[4].start : found[4].end] == item and found[1].edits in (1, 2)
    assert (found[5].start, found[5].edits) == (0, 0) and found[5].end > len(texts[5]) - 9
    assert (found[6].start, found[6].end) == (0, len(texts[6])) and found[6].edits > 10
    assert (found[7].start, found[7].end, found[7].edits) == (6, len(texts[7]), 0)


def test_archives_round_trip(spark):
    rows = [(1, "http://a/", "<p>é</p>"), (5, "http://b/", "<p>é</p>"), (3, "u", "<p>é</p>"), (2, None, None), (4, "u", ""), (7, "u", "z" * 3_000_000), (9, "r", "same"), (9, "r", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_folder(spark, "test-warc")
    whole = archives.write_archives(archives.deduplicated_records(pages), folder)
    found = archives.read_archives(archives.normalise_archives(whole, folder)).collect()
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to or 0) for r in found)
    assert got == [(1, 9, "response", 0), (2, 0, "response", 0), (3, 9, "revisit", 1), (4, 0, "revisit", 2), (5, 9, "revisit", 1), (7, 3_000_000, "response", 0), (9, 4, "response", 0), (9, 4, "revisit", 9)]
    assert {r.payload_digest for r in found if r.page_id in (2, 4)} == {archives.payload_digest(b"")}


def test_private_data_next_to_each_other_is_told_apart():
    phones, cards = ["+1 (212) 555-0143", "+44 20 7946 0958"], ["4111111111111111", "5500005555555559"]
    texts = [f"call {p} now" for p in phones] * 20 + [f"pay {c} now" for c in cards] * 20 + ["ask a.b@mail.example.com", "from 10.20.30.40 on"] * 20 + ["order 4111111111111112 x"] * 20
    model = private_data.train_span_model(private_data.training_passages(texts))
    text = f"x {phones[0]} {cards[0]} y"
    assert private_data.rule_spans(text) == []
    assert [(text[s:e], k) for s, k, e in private_data.private_spans(text, model)[1]] == [(phones[0], 3), (cards[0], 2)]
    assert private_data.private_spans("order 4111111111111112 x", model) == ([], [])
    many = [phones[0], cards[0]] * 120  # a line of several hundred tokens
    line = " ".join(many)
    assert private_data.rule_spans(line) == []
    assert [line[s:e] for s, _, e in private_data.private_spans(line, model)[1]] == many
    assert private_data.redact("a b c", [(2, 3, "email")]) == "a [EMAIL] c"


def test_text_scores_follow_the_definition(docs):
    training = docs.where("doc_id < 30")
    found = markov_model.score_texts(docs, training, states=3, rounds=1).toPandas()
    counts = Counter(w for r in training.collect() for w in [*(r.text or "").lower().split(), "\n"])
    smooth = math.log10(sum(counts.values()) + len(counts) + 1)
    expected = sorted(sum(math.log10(counts[w] + 1) - smooth for w in [*(r.text or "").lower().split(), "\n"]) for r in docs.collect())
    assert np.allclose(sorted(found.base_score), expected) and np.isfinite(found.score).all()


def test_forward_recursion_sums_over_all_state_paths():
    tables = markov_model.StateTables.from_counts(np.random.default_rng(2).random(2 + 4 + 2 * (markov_model.CLASSES + 1)), 2)
    classes = np.array([5, 9, 5, markov_model.END])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = tables.start[path[0]] * tables.emit[classes[0], path[0]]
        for t in range(1, 4):
            chance *= tables.move[path[t - 1], path[t]] * tables.emit[classes[t], path[t]]
        total += chance
    assert np.isclose(tables.log_likelihoods(classes, np.array([0, 4]))[0], math.log(total))


def test_training_counts_every_token_and_transition_once():
    tables = markov_model.StateTables.from_counts(np.random.default_rng(2).random(2 + 4 + 2 * (markov_model.CLASSES + 1)), 2)
    for sizes in ([200], [63, 1, 130], [64, 64], [3]):
        classes = np.concatenate([np.append(np.arange(n) % 7, markov_model.END) for n in sizes])
        start, move, emit = np.split(tables.expected_counts(classes), [2, 6])
        assert np.allclose([start.sum(), move.sum(), emit.sum()], [len(sizes), sum(sizes), len(classes)])


def test_main_text_leaves_out_the_parts_around_it(spark):
    def page(k: int) -> str:
        text = [" ".join(words(k * 9 + j, 25)).capitalize() + "." for j in range(4)]
        return f"<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><article><h1>{text[0]}</h1><p>{text[1]} &amp;  <b>more</b><p>{text[2]}</article><footer>{text[3]}</footer></body></html>"

    model = page_text.train_labeller([page(k) for k in range(30)])
    long = page(98).replace("</article>", f"<p>{' '.join(words(97, 25))}." * 20_000 + "</article>")
    pages = spark.createDataFrame([(1, page(99)), (2, None), (3, ""), (4, "<script>x</script>"), (5, long)], "page_id long, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages, model).collect()}
    assert len(found[1].split("\n")) == 3 and "& more" in found[1] and "Home" not in found[1]
    assert found[2] == found[3] == found[4] == ""
    assert len(found[5].split("\n")) == 20_003


def test_licence_rules(spark):
    texts = ["Some text\nLicensed under the Apache License, Version 2.0.\nMore.", "Released under the MIT License. Licensed under CC BY-NC 4.0.", "A licence to drive.", None, ""]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [["Apache-2.0"], ["MIT", "CC-BY-NC-4.0"], [], [], []]
    assert all(any(h in s for h in licences.HINTS) or "license" in s for s in licences.SENTENCES.values() if "cc by" not in s)


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NOTICES = {
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "GPL-2.0-or-later": """ * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + """3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
}


def test_official_notices_are_found_as_they_are_wrapped(spark):
    rows = [(name, f"Copyright (c) 2020 A. Author\n{text}\n\nMore text.") for name, text in NOTICES.items()]
    found = licences.scan_licences(spark.createDataFrame(rows, "name string, text string")).collect()
    assert {r.name: r.licences for r in found} == {name: [name] for name in NOTICES}


def test_licences_are_read_from_notices_in_other_words(spark):
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "The code is released under the terms of the\nMIT license, see LICENSE.": ["MIT"],
        "You get this under no warranty. It is licensed under\nthe MIT License, as stated in LICENSE.": ["MIT"],
        "The MIT License (MIT)\nCopyright (c) 2020 A. Author": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\");": ["Apache-2.0"],
        "Tool is distributed under GPLv3+.": ["GPL-3.0-or-later"],
        "This module is available under the GNU GPL, version 2, as is.": ["GPL-2.0-only"],
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published\nby the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.": ["AGPL-3.0-or-later"],
        "To the extent possible under law, A. Author has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "All photos here are published under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "It is licensed under the BSD 3-Clause License and works with the GPL.": ["BSD-3-Clause"],
        "This file is not licensed under the MIT License.": [],
        "This file is not\nlicensed under the MIT License.": [],
        "The license was provided under an MIT-style agreement.": [],
    }
    found = licences.scan_licences(spark.createDataFrame([(t,) for t in notices], "text string")).select("text", "licences").collect()
    assert {r.text: r.licences for r in found} == notices


def test_languages_are_told_apart(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = {"en": "the weather was good and they went with the others", "de": "das wetter war gut und sie gingen mit den anderen über"}
    rows = [(k, t, lang) for k in range(5) for lang, t in samples.items()] + [(90, None, "en"), (91, "text", None)]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), file)
    tests = ["They were good with the others", "Sie waren gut mit den anderen", "123 ... !", "", None, "—" * 5, "— ╬ ٣ " * 200, "— " * 200 + "über den anderen"]
    found = language.identify_languages(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und", "und", "und", "de"]


def test_word_scores_sum_over_every_segmentation():
    pieces = language.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    chances = np.random.default_rng(8).random((len(pieces.hashes), 2)) / len(pieces.hashes)
    model = language.LanguageModel(pieces, ["a", "b"], chances)
    number = {int(h): k for k, h in enumerate(pieces.hashes)}

    def plain(word: bytes) -> np.ndarray:
        """Position by position, in logarithms, with every piece of the vocabulary."""
        word, sums = b" " + word, [np.zeros(2)]
        for end in range(1, len(word) + 1):
            ways = [sums[k] + np.log(chances[number[h]]) for k in range(max(0, end - pieces.longest), end) if (h := pieces._hash(word[k:end])) in number]
            sums.append(np.logaddexp.reduce(ways))
        return sums[-1]

    texts = ["the", "straightforward", "internationalisierung", "a" * 700, "中文的一个人在大学" * 60, "über"]
    scores, counts = model.text_scores(pa.array(texts))
    assert counts.tolist() == [1] * len(texts)
    assert np.allclose(scores, [plain(t.encode()) for t in texts], rtol=1e-9)


def test_packing_round_trip(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(docs, file, capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for row in docs.where("doc_id is not null and doc_id != 22").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = found[found.doc_id == row.doc_id].sort_values("start")
        assert own.length.sum() == len(ids) and (own.start == own.length.cumsum() - own.length).all()
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    filled = found.groupby("sequence_id").length.sum()
    assert filled.max() <= 256
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.groupby("sequence_id").length.cumsum() - found.length == found.offset).all()


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert markov_model.score_texts(none, none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
    assert private_data.find_private_data(none, private_data.fit_on_documents(none)).count() == 0


def test_only_rows_with_a_wanted_key_are_set_apart_for_a_join(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as id", "cast(id as string) as text")
    keys = spark.range(0, 20_000, 100).selectExpr("if(id = 0, null, id) as wanted")
    perhaps, others = (part.select("id").toPandas()["id"] for part in split_by_keys(rows, "id", keys))
    assert len(perhaps) + len(others) == 20_000
    assert set(range(100, 20_000, 100)) <= set(perhaps.dropna()) and perhaps.isna().sum() == 1
    assert len(perhaps) < 1000


def test_a_query_keeps_its_best_over_many_lists():
    query, rep = np.array([2, 1, 1, 1, 1, 2]), np.array([5, 9, 4, 7, 7, 6])
    best = neighbours.best_of_each(query, rep, np.array([1.0, 3.0, 3.0, 8.0, 8.0, 2.0]), 2)
    assert list(zip(*(column.tolist() for column in best), strict=True)) == [(1, 7, 8.0), (1, 4, 3.0), (2, 6, 2.0), (2, 5, 1.0)]


def test_words_with_closing_marks_are_looked_up_by_their_parts():
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ("Ende&&& aber?!", "it' it's it'' o'clock", "naïve... (so) x|> a_b c__", "I'll'"):
        expected = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == expected
    assert "Ende" in words and "&&&" in words
