"""Texts that only look like one JSON object, long lookup tables and reply loops; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from commentstream.functions.scoring import lookup_sql, sql_map
from commentstream.operators.parsing import drop_malformed, explode_fields, parse_comments
from commentstream.operators.replies import reply_depth
from commentstream.operators.spelling import Speller


def test_text_after_the_object_is_rejected(spark):
    good = ['{"body":"a"}', ' {"body":"a"}\n', '{"body":"x]}"}', "{}"]
    bad = ['{"a":1}]}', '{"a":1}],"x":{}', '{"a":1}] junk }', '{"a":1},{"b":2}', '{"a":1}}', "[]", "", "null"]
    rows = [(i, text.encode()) for i, text in enumerate(good + bad)]
    messages = spark.createDataFrame(rows, "msg_id long, msg_value binary")
    valid = set(range(len(good)))
    assert {r.msg_id for r in drop_malformed(messages)[0].collect()} == valid
    assert {r.msg_id for r in parse_comments(messages).collect()} == valid
    assert {(r.msg_id, r.value) for r in explode_fields(messages, ["body", "a"]).collect()} == {
        (0, "a"), (1, "a"), (2, "x]}")}


def test_long_lookup_tables_find_every_key(spark):
    table = sql_map(((f"word{i}'é", i) for i in range(3_000)), "int")
    found = spark.range(3_001).select("id", F.expr(lookup_sql(table, "concat('word', id, '\\'é')")).alias("value"))
    assert all(row.value == (row.id if row.id < 3_000 else None) for row in found.collect())


def test_row_expressions_work_beyond_the_lookup_limit(spark):
    dictionary = spark.createDataFrame([("great", 5), ("river", 3), ("green", 2)], "word string, freq long")
    texts = spark.createDataFrame([(1, "A greaat rivr"), (2, "Gren river")], "id long, body string")
    speller = Speller(texts.select("body"), dictionary, map_limit=1)
    fixed = texts.withColumn("fixed", F.expr(speller.expression("body", strict=False)))
    joined = speller.apply_frame(texts, "id", "body", "fixed", strict=False)
    assert {(r.id, r.fixed) for r in fixed.collect()} == {(r.id, r.fixed) for r in joined.collect()}


def test_a_reply_loop_has_no_depth(spark):
    nodes = [("a", "t3_x"), ("b", "t1_a"), ("c", "t1_d"), ("d", "t1_c"), ("e", "t1_missing"), ("f", "t1_b")]
    found = reply_depth(spark.createDataFrame(nodes, "id string, parent_id string"))
    assert {r.id: r.depth for r in found.collect()} == {"a": 0, "b": 1, "c": None, "d": None, "e": None, "f": 2}
