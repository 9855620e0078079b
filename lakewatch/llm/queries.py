"""Runnable jobs over a folder of tables, one for each operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm import archives, decontamination, language, licences, markov_model, near_duplicates, neighbours, packing, page_text, private_data, ranked_search, token_counts, vector_codes
from lakewatch.llm.storage import new_folder, read_input


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth row of ``embeddings``."""
    vectors = read_input(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds an item of ``benchmark``."""
    docs, items = read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_items(docs, items)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` as WARC archives, normalise them, and read every record back."""
    folder = new_folder(spark, "warc")
    records = archives.deduplicated_records(read_input(spark, data_dir, "pages"))
    return archives.read_archives(archives.normalise_archives(archives.write_archives(records, folder), folder))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` linked by four-word shingles at a similarity of 0.85."""
    return near_duplicates.near_duplicate_components(read_input(spark, data_dir, "documents"), words=4, percent=85)


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in ``documents``: counts of the rules' matches, their digest, and all spans."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    found = private_data.find_private_data(docs, private_data.fit_on_documents(docs))
    by_rule = F.filter("private_spans", lambda s: s.by_rule)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(by_rule, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("private_spans")).alias("spans"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document under a model learnt from six sevenths of them."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    return markov_model.score_texts(docs.withColumn("held_out", held_out), docs.where(~held_out))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url", "html")
    found = page_text.extract_main_text(pages, page_text.fit_on_pages(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return licences.scan_licences(docs).select("doc_id", "licences", "licence_sentences")


def language_predictions(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.train_language_model(docs.where(~held_out), vocabulary("piece_bpe_32k.model", tokenizer_dir))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces in sequences of 4096."""
    return packing.pack_documents(read_input(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json", tokenizer_dir))


def text_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    found = token_counts.count_tokens(read_input(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 entry numbers for every row of ``embeddings``, with its error and its label's."""
    vectors = read_input(spark, data_dir, "embeddings")
    codebooks = vector_codes.train_codebooks(vectors)
    found = vector_codes.with_label_error(vector_codes.encode_vectors(vectors, codebooks))
    digest = F.lit(vector_codes.codebooks_digest(codebooks))
    return found.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents with the highest scores for each item of ``benchmark``."""
    return ranked_search.search(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"), 20)
