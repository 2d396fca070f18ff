"""Spelling variants, toxicity and token alignment against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from commentstream.llm import bpe, language, packing, spelling_variants, token_alignment, toxicity

SCHEMA = "doc_id long, text string, score string, links string, word string, n string"
TEXTS = [None, "", " ", "  two  spaces\n\n next", "Ünïcode 日本 😀 <|endoftext|> <s> é", "▁ lower block", "x" * 70_000,
         "word " * 30_000, "same text", "same text", "naïve\tnaive", "\x00 \x1c a"]
ODD = [(i % 11 or None, text, "a", "b", "c", "d") for i, text in enumerate(TEXTS)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("group_words,block_words", [(4096, 16_384), (20, 7)])
def test_near_words_equal_comparing_all_pairs(spark, group_words, block_words):
    draw = random.Random(4)
    words = {"".join(draw.choices("abÀé", k=draw.randrange(1, 8))) for _ in range(400)} | {"a" * 300, "a" * 301}
    counts = {word: draw.randrange(1, 9) for word in words}
    table = spark.createDataFrame([*counts.items()], "word string, n long")
    got = {row.word: tuple(row)[1:] for row in spelling_variants.near_words(table, group_words, block_words).collect()}
    for word in words:
        near = sorted((-counts[other], other) for other in words if one_edit(word, other))
        assert got.get(word) == ((len(near), -near[0][0], near[0][1]) if near else None)


def test_variants_follow_their_forms_to_the_root(spark):
    text = "message " * 300 + "mesage " * 50 + "Mesag " * 9 + "mÉssage messAGE single-ton " * 5 + "rarely"
    docs = spark.createDataFrame([(text, 1), (None, 2), ("", 3)], "text string, n int")
    rows = {row.word: row for row in spelling_variants.spelling_variants(docs, least_length=5).collect()}
    assert {word: (row.n, row.form, row.root) for word, row in rows.items()} == {
        "message": (305, None, "message"), "mesage": (50, "message", "message"), "mesag": (9, "mesage", "message"),
        "mÉssage": (5, "message", "message"), "single": (5, None, "single")}
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="twice"):
        spelling_variants.spelling_variants(docs, dominance=1)


def test_toxic_sentences_are_found_from_document_labels(spark):
    draw = random.Random(6)
    clean, bad = [f"plain{chr(97 + i)}" for i in range(26)], ["grolk", "vunter", "snarfed"]
    docs, labels = [], []
    for i in range(1200):
        sentences = [" ".join(draw.choices(clean, k=6)) for _ in range(draw.randrange(1, 9))]
        if i % 4 == 0:
            sentences[draw.randrange(len(sentences))] += " " + draw.choice(bad)
        docs.append((i, ". ".join(sentences)))
        labels.append((i, int(i % 4 == 0)))
    labels += [(None, 1), (5, None), (99_999, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.fit_toxicity(table.where("doc_id < 800"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    for row in toxicity.score_toxicity(table.where("doc_id >= 800"), model).collect():
        assert row.predicted == int(row.doc_id % 4 == 0) and 0 <= row.score <= 1
        assert all(any(word in row.text[span.start:span.end] for word in bad) for span in row.offending)
        assert bool(row.offending) == bool(row.predicted)
    odd = spark.createDataFrame(ODD, SCHEMA)
    assert all(row.score == 0 for row in toxicity.score_toxicity(odd, model).where("coalesce(text, '') = ''").collect())
    unlabelled = toxicity.fit_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {row.score for row in toxicity.score_toxicity(odd, unlabelled).collect()} == {0}


def plain_alignment(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[str, Counter]:
    """Groups and links by walking through the text byte by byte."""
    at_a, at_b = ([i for i, (_, token) in enumerate(side) for _ in token] for side in (a, b))
    links, groups, own = Counter(), [], ([], [])
    for i, j in sorted(set(zip(at_a, at_b, strict=True))):
        links[a[i][0], b[j][0]] += 1
    for place, (i, j) in enumerate(zip(at_a, at_b, strict=True)):
        for ids, at, side, k in ((own[0], at_a, a, i), (own[1], at_b, b, j)):
            if not place or at[place - 1] != k:
                ids.append(str(side[k][0]))
        if place + 1 == len(at_a) or (at_a[place + 1] != i and at_b[place + 1] != j):
            groups.append(",".join(own[0]) + "|" + ",".join(own[1]))
            own = [], []
    return ";".join(groups), links


def test_alignment_equals_a_walk_through_the_bytes(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    byte_level = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    symbols = packing.byte_of_symbol()
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    expected, documents = [], Counter()
    for text in TEXTS:
        a = [(i, bytes(map(symbols.get, byte_level.id_to_token(i))))
             for i in byte_level.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text or "")]
        kept = text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode()
        groups, links = plain_alignment(a, b) if kept else ("", Counter())
        documents.update(links.keys())
        expected.append((len(a) * bool(kept), len(b) * bool(kept), groups, links))
    best = defaultdict(int)
    for (a, _), count in documents.items():
        best[a] = max(best[a], count)
    want = sorted((n_a, n_b, groups, links.total(), sum(times * documents[link] for link, times in links.items()),
                   sum(times for link, times in links.items() if documents[link] == best[link[0]]))
                  for n_a, n_b, groups, links in expected)
    aligned = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    rows = token_alignment.with_support(aligned).collect()
    assert sorted((r.n_a, r.n_b, r.groups, r.n_links, r.count_sum, r.n_best) for r in rows) == want
    assert any(row[0] == 0 for row in want) and any(row[0] > 20_000 for row in want)
    assert token_alignment.with_support(aligned.limit(0)).count() == 0


def test_very_long_white_space_is_packed(spark):
    texts = [" " * 2_000_000 + "a", "\n" * 1_000_000 + "b c", "a  b " * 20_000]
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    lengths = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, lengths)) == {
        i: len(library.encode(text, add_special_tokens=False).ids) + 1 for i, text in enumerate(texts)}


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([("😀😀 🎉", None), ("𝒳 𠀀𠀀", None), ("some words", "en")], "text string, lang string")
    found = language.identify(docs, language.fit_prototypes(docs))
    assert [row.lang_pred for row in found.collect()] == ["und", "en", "en"]


def test_ids_decode_to_the_words_of_a_text(spark):
    docs = spark.createDataFrame([("Hello  wörld 日本!",), (None,), ("",)], "text string")
    path = tokenizer_file("word_bpe_49k.json")
    rows = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    library = Tokenizer.from_file(path)
    assert [row.ids for row in rows] == [library.encode(row.text or "", add_special_tokens=False).ids for row in rows]
    assert [row.decoded for row in rows] == ["hello wörld 日本 ! ", "", ""]
