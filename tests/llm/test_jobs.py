"""The pipeline's stages and the jobs over a folder of tables, on documents made up for the tests."""

from __future__ import annotations

import zlib

import pytest
from lakewatch.llm import queries
from tests.llm.test_operators import words

ENGLISH = "the weather was good and they went with the others to the old house by the river"
GERMAN = "das wetter war gut und sie gingen mit den anderen zu dem alten haus an dem fluss"
ITEM = "which of these seven coloured stones did the traveller leave beside the northern gate of the city"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of two languages with a group of copies, a benchmark leak, an address and junk."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(k, f"{base} {' '.join(words(k, 12))}", lang) for k, (base, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 10)]
    texts += [(30, f"{ENGLISH} {ENGLISH}", "en"), (31, f"{ENGLISH}  {ENGLISH}", "en")]
    texts += [(40, f"{ENGLISH}. {ITEM}. {ENGLISH}", "en"), (50, f"{GERMAN} some.one@example.org {GERMAN}", "de")]
    texts += [(60, "12 -- 34 !", None), (61, None, None), (62, "", "en")]
    rows = [(i, t, lang, "made", len(t or "")) for i, t, lang in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = [(i, [float((i * k) % 7) / 7 for k in range(1, 33)], i % 2) for i in range(70)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_jobs_return_their_columns_for_every_row(spark, folder):
    found = queries.language_predictions(spark, folder).collect()
    assert len(found) == 27
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {60, 61, 62}
    counts = queries.text_token_counts(spark, folder)
    assert counts.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert counts.where("over_limit").count() == 0
    assert counts.count() == 27
    codes = queries.compressed_vectors(spark, folder)
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert codes.where("length(code) = 32").count() == 70
    ranked = queries.ranked_documents(spark, folder)
    assert ranked.orderBy("rank").first().doc_id == 40
    spans = {r.doc_id: (r.n_email, r.spans) for r in queries.private_data_spans(spark, folder).collect()}
    start = len(GERMAN) + 1
    assert spans[50] == (1, f"email:{start}:{start + len('some.one@example.org')}")
