"""Training-data operators against plain-Python versions on small made-up rows.

All texts, addresses and numbers here are invented for the tests. ``ODD`` has
the rows every operator must take: nulls, empty and very long texts, ties,
repeated rows, and extra columns named like the operators' own results.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from commentstream.llm import (
    bpe,
    exact_dedup,
    language,
    licenses,
    links,
    near_duplicates,
    near_vectors,
    packing,
    personal_data,
    repeated_lines,
    url_filter,
)

SCHEMA = "doc_id long, text string, kept boolean, component_id long, text_key string, body string, id string"
LONG = " ".join(f"word{i % 5000}" for i in range(60_000))
TEXTS = [
    (1, "Some plain text about rivers."), (2, "Some plain text about rivers."), (3, None), (4, ""), (5, "  \n \t "),
    (None, "Some plain text about rivers."), (None, None), (7, "Some plain text about rivers."),
    (7, "Some plain text about rivers."), (8, LONG), (9, LONG + " end"), (10, "x"), (11, "Ünïcode 日本 😀 <|endoftext|> é"),
]
ODD = [(doc_id, text, True, 1, "a", "b", "c") for doc_id, text in TEXTS]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_duplicates_mark_the_largest_id(odd, empty):
    groups = defaultdict(list)
    for doc_id, text in TEXTS:
        groups[text or ""].append(doc_id)
    rows = exact_dedup.exact_duplicates(odd).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = groups[row.doc.text or ""]
        largest = max((i for i in ids if i is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (largest, len(ids), row.doc.doc_id == largest)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_dropping_exact_duplicates_leaves_one_row_for_each_text(odd, empty):
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns
    assert Counter(row.text or "" for row in kept.collect()) == Counter({text or "" for _, text in TEXTS})
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_a_full_bitmap_changes_no_result(odd):
    small = exact_dedup.refine(odd, bits=32768)
    assert small.where("text_key is not null").count() >= exact_dedup.refine(odd).where("text_key is not null").count()


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"), ("a.com", "/x/p", "block")]
    urls = [None, "", "no scheme", "http://a.com", "http://a.com/x/1", "HTTP://WWW.A.com/x/", "http://b.a.com/x/pq?u=/",
            "http://ba.com/x/", "http://a.org/x/", "http://a.com?/x/", "http://a.com/x/#top", "http://www.a.com/x/p",
            "http://a.com/" + "y/" * 20_000] * 2
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, table).collect()
    assert len(rows) == len(urls)
    for row in rows:
        rest = (row.page.url or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = ascii_lower(host)
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, "allow", None))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best[3], best[2])
    assert {row.verdict for row in url_filter.judge_urls(pages, table.limit(0), default="block").collect()} == {"block"}


def test_license_phrases_and_notices(spark, odd, empty):
    texts = ["Released UNDER the MIT-License. under the mit license", "CC BY-NC 4.0; cc by nc", "the mit license",
             "Apache License, Version 2.0", "Apache License Version 20", "Under the GNU General Public License",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        odd.select("doc_id", "text"))
    rows = licenses.scan_licenses(docs).collect()
    assert len(rows) == len(texts) + len(TEXTS)
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(row.doc.text or ""))
        places = {(notice.label, at) for notice in licenses.BASE for at in range(len(words))
                  if words[at:at + len(notice.text.split())] == notice.text.split()}
        assert (row.n_words, {tuple(place) for place in row.places}) == (len(words), places)
        assert set(row.base_labels) == {label for label, _ in places} <= set(row.labels)
    labels = {row.doc.text: row.labels for row in rows}
    assert labels[texts[5]] == ["gpl"] and labels[texts[6]] == ["mit"] and labels[texts[2]] == []
    assert licenses.scan_licenses(empty).count() == 0


def test_packing_keeps_every_token_once(odd, empty):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.tokenize_pieces(odd, tokenizer_file("byte_bpe_50k.json"), with_ids=True)
    rows = packing.pack(pieces).collect()
    found = Counter()
    for row in rows:
        if row.piece == 0:
            own = [r for r in rows if r.doc_id == row.doc_id]
            if len({r.piece for r in own}) == len(own):
                found[tuple(i for r in sorted(own, key=lambda r: r.piece) for i in r.ids)] += 1
    expected = {tuple([*library.encode(text or "", add_special_tokens=False).ids, 0]) for _, text in TEXTS}
    assert set(found) <= expected and {len(ids) for ids in found} >= {len(ids) for ids in expected if len(ids) > 100}
    assert sum(len(r.ids) for r in rows) == sum(
        len(library.encode(text or "", add_special_tokens=False).ids) + 1 for _, text in TEXTS)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for content in sequences.values():
        end = 0
        for offset, length in sorted(content):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_best_two_fit_is_close_to_the_lower_bound(seed):
    draw = random.Random(seed)
    lengths = [min(100, max(1, int(draw.expovariate(1 / 30)))) for _ in range(2_000)]
    bins, offsets = packing.best_two_fit(lengths, 100)
    filled = Counter()
    for length, own in zip(lengths, bins, strict=True):
        filled[own] += length
    assert max(filled.values()) <= 100 and len(filled) <= -(-sum(lengths) // 100) * 1.01 + 1
    assert len(set(zip(bins, offsets, strict=True))) == len(lengths)


def test_token_ids_of_a_large_batch_come_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    run = packing.tokenize_pieces(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2500)), "text": ["A short text."] * 2500})
    parts = list(run(iter([batch])))
    assert [i for part in parts for i in part.column("doc_id").to_pylist()] == list(range(2500))
    assert max(part.num_rows for part in parts) <= 1000


def test_personal_data_matches_plain_patterns_on_random_text():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits: str) -> bool:
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(v - 9 * (v > 9) for v in values) % 10 == 0

    def valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    draw = random.Random(3)
    for _ in range(5_000):
        text = "".join(draw.choices("0123456789.. -+@ab()", k=draw.choice((10, 40, 80))))
        expected = {(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text)
                    if valid(kind, m[0])}
        assert set(personal_data.plain_spans(text)) == expected


@pytest.mark.parametrize(("text", "found"), [
    ("write to jo [at] mail [dot] org now", "jo [at] mail [dot] org"),  # all addresses are made up
    ("jo at mail dot org", "jo at mail dot org"), ("jо@mаil.org", "jо@mаil.org"),
    ("call plus one two three four five six seven eight nine zero", "plus one two three four five six seven eight nine zero"),
    ("see you at the dot product", None), ("one or two of them", None), ("1" * 200_000, None)])
def test_disguised_personal_data_keeps_source_offsets(text, found):
    spans = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [text[span.start:span.end] for span in spans] == ([found] if found else [])


def test_redaction_takes_odd_rows(odd, empty):
    rows = personal_data.find_personal_data(odd, redacted=True).collect()
    assert Counter(row.clean_text for row in rows) == Counter(text for _, text in TEXTS)
    assert personal_data.redact("a b@c.de f", personal_data.plain_spans("a b@c.de f")) == "a [email] f"
    assert personal_data.find_personal_data(empty).count() == 0


def test_streaming_bpe_equals_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdeinorst'’ \n12½Aéßñ.,!-\x85\xa0\x1c日Σςİ😀́е", k=k)) for k in range(300)]
    texts += ["".join(draw.choices("ehtinsao", k=2_000)), "a" * 1_000, "x<|endoftext|> y", "", *(t or "" for _, t in TEXTS)]
    for text in texts:
        assert list(codec.encode(text)) == library.encode(text, add_special_tokens=False).ids
    assert "".join(codec.decode(codec.encode("Größe 日本 ok"))) == "größe 日本 ok "


def test_bpe_digests_take_odd_rows(odd, empty):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in bpe.round_trip_digests(odd, tokenizer_file("word_bpe_49k.json")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.round_trip_digests(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_language_profiles_on_held_out_text(spark, odd, empty):
    words = {"aa": "the river runs through green fields and towns".split(),
             "bb": "der fluss zieht durch grüne felder und städte".split()}
    draw = random.Random(1)
    texts = [(i, " ".join(draw.choices(words[lang], k=12)), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    prototypes = language.fit_prototypes(spark.createDataFrame(texts[:100], "doc_id long, text string, lang string"))
    rows = language.identify(spark.createDataFrame(texts[100:], "doc_id long, text string, lang string"), prototypes)
    assert rows.where("lang <> lang_pred").count() == 0
    for row in language.identify(odd, prototypes).collect():
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or "")) and 0 <= row.score <= 1
    assert {r.lang_pred for r in language.identify(odd, {}).collect()} == {"und"}
    assert language.fit_prototypes(empty.withColumn("lang", empty.text)) == {}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(spark, keep_first):
    draw = random.Random(2)
    lines = ["Home | About", " home | about\t", "unique", "", "é", "x" * 5_000]
    texts = [(i, "\n".join([*draw.choices(lines, k=draw.randrange(6)), f"own {i}"])) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "\n\n")]
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(list)
    for doc_id, text in texts:
        for line in {key(line) for line in (text or "").split("\n")} - {""}:
            holders[line].append(doc_id)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for row in repeated_lines.drop_repeated_lines(docs, keep_first=keep_first).collect():
        seen, kept = set(), []
        for line in (row.doc.text or "").split("\n"):
            owners = holders.get(key(line), [])
            first = keep_first and row.doc.doc_id == min(owners, default=None) and key(line) not in seen
            seen.add(key(line))
            if len(owners) < 10 or first:
                kept.append(line)
        n_lines = (row.doc.text or "").count("\n") + 1
        assert (row.kept_text, row.n_lines, row.n_dropped) == ("\n".join(kept), n_lines, n_lines - len(kept))


def test_components_of_chains_and_random_links(spark):
    draw = random.Random(4)
    pairs = [(i, i + 1) for i in range(80)] + [(draw.randrange(100, 900), draw.randrange(100, 900)) for _ in range(500)]
    label = {node: node for pair in pairs for node in pair}
    for _ in range(len(label)):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    found = {r.node: r.component for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {node: label[node] for a, b in pairs if a != b for node in (a, b)}


def test_near_duplicates_against_all_pairs(spark, odd, empty):
    draw = random.Random(6)
    texts = []
    for group in range(25):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.choice((3, 40, 200)))]
        for _ in range(draw.randrange(1, 8)):
            copy = [f"v{draw.randrange(3000)}" if draw.random() < 0.008 else word for word in words]
            texts.append((100 + len(texts), (" " if group % 2 else "\n").join(copy).upper()))
    texts += [(doc_id, text) for doc_id, text in TEXTS if doc_id is not None and doc_id != 7]
    sets = {}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc_id: doc_id for doc_id in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(10):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, percent=85).collect()}
    assert found == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(odd).count() == len(TEXTS)
    assert near_duplicates.drop_near_duplicates(odd).columns == odd.columns
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_variants_of_a_template_join_through_it(spark):
    draw = random.Random(12)
    template = [f"w{i}" for i in range(100)]
    texts = [(0, " ".join(template))]
    for doc_id in range(1, 1500):  # 88 per cent similar to the template, mostly 79 to each other
        words = list(template)
        words[draw.randrange(10, 90)] = f"v{doc_id}"
        words[0] = f"u{doc_id}"
        texts.append((doc_id, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs, percent=85).where("component_id <> 0").count() == 0


def test_variants_of_a_missing_template_join_through_each_other(spark):
    draw = random.Random(13)
    texts, intact = [], np.ones((4000, 296), np.float32)  # which shingles of the template each variant still has
    for doc_id in range(len(intact)):
        words = [f"w{i}" for i in range(300)]
        for place in draw.sample(range(300), 3):
            words[place] = f"v{doc_id}p{place}"
            intact[doc_id, max(0, place - 4):place + 1] = 0
        texts.append((doc_id, " ".join(words)))
    shared = intact @ intact.T
    linked = 100 * shared >= 85 * (2 * 296 - shared)
    label, before = np.arange(len(intact)), None
    while before is None or (label != before).any():
        before, label = label, np.where(linked, label, len(intact)).min(axis=1)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.id: r.component_id for r in near_duplicates.near_duplicates(docs, percent=85).collect()}
    assert found == dict(enumerate(label.tolist()))


def test_near_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(60, 16))
    vectors = [(centre + draw.normal(scale=0.25, size=16)).tolist() for centre in centres for _ in range(6)]
    vectors += [vectors[0]] * 40 + [[2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15, [1.0] * 3]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    label = np.arange(len(unit))
    for _ in range(len(unit)):
        label = np.minimum(label, np.where(linked, label, len(unit)).min(axis=1))
    table = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    found = {r.id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(table).collect()}
    true, seen = linked.sum(), sum(found[i][0] for i in range(len(unit)))
    assert 0.9 * true <= seen <= true and len(found) == len(vectors) + len(odd)
    assert np.mean([found[i][1] == label[i] for i in range(len(unit))]) >= 0.9
    assert all(found[i] == (0, i, True) for i in range(len(vectors), len(found)))
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_near_vectors_in_a_large_group_and_of_several_lengths(spark):
    draw = np.random.default_rng(9)
    group = draw.normal(size=64) + draw.normal(scale=0.25, size=(10_000, 64))  # median cosine 0.94
    vectors = np.concatenate([group, draw.normal(size=(20_000, 64))])
    short = [[1.0, 2.0], [1.0, 2.0], [2.0, 4.1], [-1.0, 2.0]]
    rows = [*enumerate(vectors.tolist()), *enumerate(short, len(vectors))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(8)
    found = {r.id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(table).collect()}
    unit = group / np.linalg.norm(group, axis=1, keepdims=True)
    true = sum(int((unit[at:at + 1000] @ unit.T >= 0.9).sum()) for at in range(0, len(unit), 1000)) - len(unit)
    assert 0.99 * true <= sum(found[i][0] for i in range(len(group))) <= true
    assert {found[i][1] for i in range(len(group))} == {0}
    assert [found[i] for i in range(30_000, 30_004)] == [(2, 30_000)] * 3 + [(0, 30_003)]
