"""The operators applied to whole standard tables: ``(spark, folder) -> DataFrame``.

Each function reads its table, runs its operator with production parameters and
returns one digest row for each input row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentstream.llm import (
    bpe,
    exact_dedup,
    language,
    licenses,
    near_duplicates,
    near_vectors,
    packing,
    personal_data,
    repeated_lines,
    token_alignment,
    toxicity,
    url_filter,
)
from commentstream.llm.common import read_table

URL_RULES = [  # host, path, verdict
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays, for every document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    marked = exact_dedup.exact_duplicates(docs)
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", "doc.text_sha256")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules).select("page.page_id", "host", "path", "rule", "verdict")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    starts = F.transform("places", lambda place: place.start.cast("long"))
    return licenses.scan_licenses(docs).select(
        "doc.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the packed training sequences."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    prototypes = language.fit_prototypes(docs.where(~language.held_out()))
    return language.identify(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the plain spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("plain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(joined("plain"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(docs, tokenizer_file("word_bpe_49k.json")).drop("text")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least ten documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, at a similarity of 85 per cent."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, percent=85).withColumnRenamed("id", "doc_id")


def near_vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return near_vectors.near_vectors(vectors).withColumnRenamed("id", "vec_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(~language.held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", language.held_out().alias("held_out"), "score", "predicted")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how usual its links are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(
        docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    written = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.with_support(aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", written.alias("groups_sha256"), "links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
