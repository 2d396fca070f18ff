"""The corpus pipeline from end to end on small made-up documents."""

from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from commentstream.llm import packing
from commentstream.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = " ".join(f"stone{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))


def test_each_stage_takes_effect(spark):
    texts = [WORDS, WORDS, WORDS + " end", "Write to someone@mail.example today", None, "12 34", "A clean text."]
    rows = [(i, text, "en" if i % 2 else None, None, text and len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {row.doc_id: row.text for row in docs.collect()}
        docs = spark.createDataFrame([tuple(row) for row in docs.collect()], SCHEMA)
    assert set(seen["language"]) == {0, 1, 2, 3, 6}
    assert set(seen["exact_dedup"]) == {1, 2, 3, 6}
    assert set(seen["near_dedup"]) == {1, 3, 6}
    assert seen["personal_data"][3] == "Write to [email] today" and seen["personal_data"][6] == texts[6]
    packed = {row.doc_id: row for row in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()}
    assert set(packed) == {1, 3, 6}
    vocabulary = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for doc_id, row in packed.items():
        assert len(row.ids) == row.length and row.ids[-1] == packing.SEPARATOR_ID
        assert vocabulary.decode(row.ids[:-1]) == seen["personal_data"][doc_id]


def test_an_empty_table_passes_through(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
        docs = spark.createDataFrame([], docs.schema)
