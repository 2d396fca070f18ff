"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; what it
returns is written as Parquet and read again as the next stage's ``docs``. All
but the last return the columns of ``documents``.

1. ``language``: documents without a recognisable language go.
2. ``exact_dedup``: one document of each text stays.
3. ``near_dedup``: one document of each near-duplicate component stays.
4. ``personal_data``: personal data is replaced by its kind in brackets.
5. ``packing``: documents become pieces of fixed-length token sequences, with their token ids.

An empty input passes through as empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentstream.llm import exact_dedup, language, near_duplicates, packing, personal_data
from commentstream.llm.common import read_table, stored
from commentstream.llm.queries import tokenizer_file


def _boxed(docs: DataFrame) -> DataFrame:
    """``text`` beside all other columns in one, whose names then can't clash with an operator's."""
    return docs.select(F.struct("*").dropFields("text").alias("rest"), "text")


def _unboxed(boxed: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``boxed`` with the columns of ``docs``."""
    return boxed.select(F.col("rest").withField("text", F.col(text_col)).alias("doc")).select("doc.*").select(
        docs.columns)


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a language; the profiles come from the labelled documents themselves.

    Without any label nothing can be learned, and every document stays.
    """
    prototypes = language.fit_prototypes(docs)
    if not prototypes:
        return docs
    found = language.identify(_boxed(docs), prototypes).where(F.col("lang_pred") != language.UNDETERMINED)
    return _unboxed(found, docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data masked; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(_boxed(docs), redacted=True)
    n_chars = F.when(F.size("spans") > 0, F.length("clean_text").cast("long")).otherwise(F.col("rest.n_chars"))
    return _unboxed(found.withColumn("rest", F.col("rest").withField("n_chars", n_chars)), docs, "clean_text")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", with_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name}")
    return docs
