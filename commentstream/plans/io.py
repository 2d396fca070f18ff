"""Publishing, document storage and enrichment plans.

Targets live in a fresh folder of each run below the shared checkpoint root
(see ``commentstream.session``); every plan writes, then returns what it
wrote read back from the target, which proves the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentstream.functions.json import JSON_WHITESPACE
from commentstream.operators import courses
from commentstream.operators.parsing import parse_texts
from commentstream.operators.sentiment import sentiment_label
from commentstream.plans.common import table
from commentstream.plans.common import with_comments
from commentstream.plans.sentiment import LABEL_SQL, SCORES_CTE, model_for
from commentstream.session import run_folder
from commentstream.sources.documents import read_documents, write_documents
from commentstream.sources.topics import publish


def publish_comment_dump(spark: SparkSession, folder: str, topic: str = "comments.dump") -> DataFrame:
    """Every dump line, blank and broken ones too, as a keyless message."""
    target = f"{run_folder(spark, 'publish_comment_dump')}/topic"
    publish(table(spark, folder, "comment_dump"), "line", target, topic)
    return spark.read.parquet(target).select("msg_key", F.col("msg_value").cast("string"))


def publish_course_views(spark: SparkSession, folder: str, topic: str = "course.views") -> DataFrame:
    """Each view as a keyless message whose value is the course name."""
    target = f"{run_folder(spark, 'publish_course_views')}/topic"
    named = courses.lookup_course_names(table(spark, folder, "course_views"), table(spark, folder, "courses"))
    publish(named, "course_name", target, topic, extra=("view_id",))
    return spark.read.parquet(target).select("view_id", F.col("msg_value").alias("course_name"))


STORE_OPTIONS = {"compression": "gzip"}


def store_documents(spark: SparkSession, folder: str, collection: str = "course_titles",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Course titles appended as documents to a named collection."""
    target = run_folder(spark, "store_documents")
    titles = table(spark, folder, "course_titles")
    write_documents(titles, target, collection, "json", options or STORE_OPTIONS)
    return read_documents(spark, target, titles.schema, collection, "json")


def json_documents(messages: DataFrame) -> DataFrame:
    """``msg_id, text, body``: the JSON text of each valid message and its comment body."""
    raw = messages.select("msg_id", F.col("msg_value").cast("string").alias("text"))
    return parse_texts(raw, "text", keep=("msg_id", "text"), fields=("body",)).select("msg_id", "text", "body")


def enrich_documents(documents: DataFrame, folder: str, analysed_at: str) -> DataFrame:
    """``msg_id, document``: the JSON object of each of ``json_documents`` with
    ``current_timestamp``, ``sentiment_value`` and ``sentiment_value_num``
    appended; the original fields and their text stay unchanged. Scores use the word lists
    of ``folder``; on a stream, call this for each micro batch."""
    scored = model_for(documents.sparkSession, folder, documents).score_frame(documents, out="num")
    added = F.to_json(F.struct(F.lit(analysed_at).alias("current_timestamp"),
                               sentiment_label("num").alias("sentiment_value"),
                               F.col("num").alias("sentiment_value_num")),
                      {"ignoreNullFields": "false"})
    body = F.btrim("text", F.lit(JSON_WHITESPACE))
    inner = F.btrim(F.substring(body, 2, F.length(body) - 2), F.lit(JSON_WHITESPACE))
    extra = F.substring(added, 2, F.length(added) - 1)
    doc = F.when(inner == "", F.concat(F.lit("{"), extra)) \
        .otherwise(F.concat(F.substring(body, 1, F.length(body) - 1), F.lit(","), extra))
    return scored.select("msg_id", doc.alias("document"))


ENRICHED_SCHEMA = T.StructType([
    T.StructField("current_timestamp", T.StringType()),
    T.StructField("sentiment_value", T.StringType()),
    T.StructField("sentiment_value_num", T.DoubleType()),
])


def enrich_and_store(spark: SparkSession, folder: str,
                     analysed_at: str = "2026-05-04T12:00:00Z") -> DataFrame:
    """Enriched documents stored in a collection, then their added fields read back."""
    messages = table(spark, folder, "comment_messages")
    docs = enrich_documents(json_documents(messages), folder, analysed_at)
    target = run_folder(spark, "enrich_and_store")
    write_documents(docs, target, "comments", "parquet")
    stored = spark.read.parquet(f"{target}/comments")
    fields = F.from_json("document", ENRICHED_SCHEMA)
    return stored.select("msg_id", fields.alias("f")).select(
        "msg_id", "f.current_timestamp", "f.sentiment_value", "f.sentiment_value_num")


PUBLISH_COMMENT_DUMP_SQL = "SELECT CAST(NULL AS BLOB) AS msg_key, line AS msg_value FROM comment_dump"
PUBLISH_COURSE_VIEWS_SQL = """
SELECT v.view_id, c.course_name FROM course_views v LEFT JOIN courses c ON v.course_key = c.course_key"""
STORE_DOCUMENTS_SQL = "SELECT course_id, title FROM course_titles"


ENRICH_AND_STORE_SQL = with_comments(f"""
SELECT msg_id, '2026-05-04T12:00:00Z' AS current_timestamp, {LABEL_SQL} AS sentiment_value,
       sentiment AS sentiment_value_num
FROM scores""", SCORES_CTE)
