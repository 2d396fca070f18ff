"""SQL expressions for spelling correction and lexicon sentiment.

One text definition serves the DataFrame API (through ``F.expr``), the SQL
function ``Sentiment(text)`` and streaming queries alike. Lookup tables enter
as map literals; callers build them only from tables whose size they have
checked (see ``operators.spelling`` and ``operators.sentiment``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

from commentstream.functions.text import SCORING_TOKEN, SENTENCE, SPELLING_TOKEN

SEGMENT = f"{SPELLING_TOKEN}|[^A-Za-z']+"
TOKEN_START = "^[A-Za-z']"


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


LOOKUP_BUCKETS = 64  # a map is searched entry by entry, so each table is split by a hash of its keys


def _bucketed(entries: Iterable[tuple[str, str]], value_type: str) -> str:
    """An array of typed map literals; ``lookup_sql`` finds the one that may hold a key."""
    buckets: list[list[str]] = [[] for _ in range(LOOKUP_BUCKETS)]
    for key, rendered in entries:
        buckets[zlib.crc32(key.encode()) % LOOKUP_BUCKETS].append(f"{sql_string(key)}, {rendered}")
    maps = ", ".join(f"cast(map({', '.join(parts)}) as map<string,{value_type}>)" for parts in buckets)
    return f"array({maps})"


def lookup_sql(table: str, key: str) -> str:
    """The value of ``key`` in a table built by ``sql_map`` or ``lexicon_map``; null if absent."""
    return f"element_at(element_at({table}, cast(crc32(cast({key} as binary)) % {LOOKUP_BUCKETS} as int) + 1), {key})"


def sql_map(entries: Iterable[tuple[str, object]], value_type: str) -> str:
    """A typed lookup table from (text key, value) pairs."""
    def rendered(value: object) -> str:
        if value is None:
            return "NULL"
        if isinstance(value, bool):
            return "true" if value else "false"
        return sql_string(value) if isinstance(value, str) else str(int(value))

    return _bucketed(((key, rendered(value)) for key, value in entries), value_type)


def _once(value: str, var: str, body: str) -> str:
    """``body`` with ``var`` bound to ``value``, which is evaluated once."""
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def _is_token_start(s: str) -> str:
    """The segment starts with an ASCII letter or an apostrophe."""
    return f"(ascii({s}) BETWEEN 65 AND 90 OR ascii({s}) BETWEEN 97 AND 122 OR ascii({s}) = 39)"


def corrected_sql(text: str, known: str, fixes: str, strict: bool = True) -> str:
    """The text with each unknown token replaced by its correction.

    ``known`` maps dictionary words to true; ``fixes`` maps unknown lower-case
    tokens to their correction. A token starting with an upper-case letter
    gets an upper-case first letter. With ``strict``, one unknown token
    without a correction leaves the whole text unchanged. Every segment is
    looked up once; an unknown token without correction becomes null.
    """
    segs = f"regexp_extract_all({text}, {sql_string(SEGMENT)}, 0)"
    cased = ("CASE WHEN ascii(s) BETWEEN 65 AND 90 "
             "THEN concat(upper(substring(f, 1, 1)), substring(f, 2)) ELSE f END")
    fixed = (f"transform({segs}, s -> CASE WHEN {_is_token_start('s')} "
             f"AND NOT coalesce({lookup_sql(known, 'lower(s)')}, false) "
             f"THEN {_once(lookup_sql(fixes, 'lower(s)'), 'f', cased)} ELSE s END)")
    if strict:
        rebuilt = _once(fixed, "fx", f"CASE WHEN exists(fx, x -> x IS NULL) THEN {text} "
                                     "ELSE array_join(fx, '') END")
    else:
        rebuilt = f"array_join(zip_with({fixed}, {segs}, (x, s) -> coalesce(x, s)), '')"
    return f"CASE WHEN {text} IS NOT NULL THEN {rebuilt} END"


def sentences_sql(text: str) -> str:
    """Sentences of a text in order, trimmed of spaces, blanks dropped."""
    found = f"regexp_extract_all({text}, {sql_string(SENTENCE)}, 0)"
    return f"filter(transform({found}, x -> btrim(x, ' ')), x -> x != '')"


def sentence_score_sql(sentence: str, lexicon: str) -> str:
    """Clamped lexicon score of one sentence, as INT.

    ``lexicon`` maps words to ``named_struct('w', weight, 'n', negates)``.
    Each token is looked up once; one pass carries the running sum and
    whether the token just seen negates the next one.
    """
    tokens = f"regexp_extract_all(lower({sentence}), {sql_string(SCORING_TOKEN)}, 0)"
    looked = f"transform({tokens}, t -> {lookup_sql(lexicon, 't')})"
    weight = "coalesce(e.w, 0)"
    step = (f"(acc, e) -> named_struct('total', acc.total + CASE WHEN acc.neg THEN -{weight} "
            f"ELSE {weight} END, 'neg', coalesce(e.n, false))")
    total = f"aggregate({looked}, named_struct('total', 0, 'neg', false), {step}, acc -> acc.total)"
    return f"cast(greatest(-2, least(2, {total})) as int)"


def mean_score_sql(text: str, lexicon: str) -> str:
    """Unweighted mean of the sentence scores of a text; null for null text
    or a text without sentences."""
    score = sentence_score_sql("x", lexicon)
    step = f"(m, x) -> named_struct('s', m.s + {score}, 'n', m.n + 1)"
    finish = "m -> CASE WHEN m.n > 0 THEN m.s / m.n END"
    mean = (f"aggregate({sentences_sql(text)}, named_struct('s', CAST(0 AS DOUBLE), 'n', 0), "
            f"{step}, {finish})")
    return f"CASE WHEN {text} IS NOT NULL THEN {mean} END"


def lexicon_map(rows: Iterable[tuple[str, int, bool]]) -> str:
    """Lookup table word -> named_struct('w', weight, 'n', negates)."""
    return _bucketed(((w, f"named_struct('w', {int(x)}, 'n', {'true' if n else 'false'})") for w, x, n in rows),
                     "struct<w:int,n:boolean>")
