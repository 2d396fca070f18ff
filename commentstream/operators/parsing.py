"""From topic messages to comment records.

Each operator is a ``DataFrame -> DataFrame`` function over messages with the
topic envelope (``msg_id, topic, topic_partition, msg_offset, msg_key,
msg_value, broker_ts``). They are row-local: no shuffle, and they work the
same on batch and streaming frames. A message that is not a JSON object never
stops a job; it is routed to the rejected side instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentstream.functions.json import (
    STRICT_JSON, epoch_seconds_ts, is_json_object, json_object, json_object_parsed,
    parse_raw_comment, strict_int, with_check)
from commentstream.schema import COMMENT_FIELDS, INT_FIELDS

ENVELOPE_COLUMNS = ("msg_id", "topic", "topic_partition", "msg_offset", "broker_ts")


def with_validity(messages: DataFrame, payload: str = "msg_value") -> DataFrame:
    """Adds ``valid``: the payload is UTF-8 text holding one JSON object."""
    return messages.withColumn("valid", is_json_object(payload))


def drop_malformed(messages: DataFrame, payload: str = "msg_value") -> tuple[DataFrame, DataFrame]:
    """Splits messages into (valid, rejected), both keeping their columns."""
    judged = with_validity(messages, payload)
    valid = judged.where("valid").drop("valid")
    rejected = judged.where(~F.col("valid")).drop("valid")
    return valid, rejected


def _typed(raw, name: str):
    value = raw[name]
    return (strict_int(value) if name in INT_FIELDS else value).alias(name)


def parse_texts(frame: DataFrame, text: str, keep: Iterable[str] = (),
                fields: Iterable[str] | None = None, fail_fast: bool = False) -> DataFrame:
    """Comment records from a column of JSON text; rows that are not one JSON
    object are left out (or, with ``fail_fast``, stop the job with an error).
    Each text is parsed once.

    ``fields`` narrows the record to the named fields; the parser then builds
    no values for the others. The event time ``ts`` is always added.
    """
    keep = list(keep)
    wanted = list(COMMENT_FIELDS) if fields is None else [f for f in COMMENT_FIELDS if f in set(fields)]
    parsed_fields = wanted if "created_utc" in wanted else wanted + ["created_utc"]
    # The parse sits in a one-element generator so that the validity filter
    # cannot be pushed below it, which would parse every text a second time.
    parsed = frame.select(*keep, F.inline(F.array(F.struct(
        F.col(text).alias("__text"),
        parse_raw_comment(text, parsed_fields).alias("__parsed")))))
    ok = json_object_parsed("__text", F.col("__parsed"))
    if fail_fast:
        parsed = parsed.withColumn("__ok", F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.lit("message is not one JSON object"))))
        ok = F.col("__ok")
    valid = parsed.where(ok)
    raw = json_object(F.col("__parsed"))
    return valid.select(*keep, *[_typed(raw, name) for name in wanted],
                        epoch_seconds_ts(raw["created_utc"]).alias("ts"))


def parse_comments(messages: DataFrame, keep: Iterable[str] = ("msg_id",),
                   payload: str = "msg_value", fields: Iterable[str] | None = None,
                   fail_fast: bool = False) -> DataFrame:
    """Valid messages decoded into the 22-field comment record with ``ts``.

    ``keep`` names envelope columns to carry in front of the record. Unknown
    JSON fields are ignored; resent messages give rows again. Messages that
    are not JSON objects are skipped, or stop the job with ``fail_fast``.
    """
    keep = list(keep)
    text = messages.select(*keep, F.col(payload).cast("string").alias("__payload"))
    return parse_texts(text, "__payload", keep, fields, fail_fast)


def extract_fields(messages: DataFrame, payload: str = "msg_value") -> DataFrame:
    """``msg_id, ups, subreddit, body, author`` of each valid message."""
    comments = parse_comments(messages, payload=payload,
                              fields=("ups", "subreddit", "body", "author"))
    return comments.select("msg_id", "ups", "subreddit", "body", "author")


def explode_fields(messages: DataFrame, names: Iterable[str],
                   payload: str = "msg_value") -> DataFrame:
    """One row per chosen top-level field present in each valid message.

    ``value`` is the field as text (strings decoded, other values as compact
    JSON text, JSON null as null). Names match exactly.
    """
    names = sorted(set(names))
    text = F.col(payload).cast("string")
    # One parse gives both the verdict and the fields; the generator keeps the
    # validity filter from being pushed below it and parsing again.
    parsed = messages.select("msg_id", F.inline(F.array(F.struct(
        text.alias("__text"),
        F.from_json(with_check(text), "array<map<string,string>>", STRICT_JSON).alias("__parsed")))))
    valid = parsed.where(json_object_parsed("__text", F.col("__parsed")))
    return (valid.select("msg_id", F.explode(json_object(F.col("__parsed"))).alias("field", "value"))
            .where(F.col("field").isin(*names)))


def stamp_time(comments: DataFrame, mode: str = "event", broker_col: str = "broker_ts") -> DataFrame:
    """Sets ``ts``, the time windows use.

    ``event``: ``created_utc`` as whole epoch seconds (null when absent or not
    digits). ``broker``: the broker's append time. ``processing``: the time
    the batch is processed, which makes results depend on when a job runs.
    """
    if mode == "event":
        return comments.withColumn("ts", epoch_seconds_ts("created_utc"))
    if mode == "broker":
        return comments.withColumn("ts", F.col(broker_col))
    if mode == "processing":
        return comments.withColumn("ts", F.current_timestamp())
    raise ValueError(f"unknown time mode {mode!r}")
