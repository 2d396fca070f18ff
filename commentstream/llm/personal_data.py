"""Personal data in text, disguised or plain, with spans that point into the source.

Four kinds are found: email addresses, IPv4 addresses, payment cards (Luhn
check) and international phone numbers. Plain ones are matched in the text as
it is. A second look undoes disguises first: look-alike letters and digits,
``[at]`` and ``dot``, and spelled-out digits. That step remembers where each
character came from, so what it finds is reported by its place in the source.

Defined results for odd input: a null text is empty and has no spans; texts are
judged one by one, so repeated rows, null ids and other columns have no effect;
the search is linear, also in long runs of digits or letters.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from commentstream.llm.common import with_columns

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9][0-9.]*+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "с": "c", "е": "e", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "х": "x", "у": "y",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P", "Т": "T",
    "Х": "X", "α": "a", "ο": "o", "ν": "v", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Ο": "O", "Ρ": "P",
}
DIGIT_WORDS = {word: str(digit) for digit, word in enumerate(
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"))}

_DIGIT = rf"(?:{'|'.join(DIGIT_WORDS)})"
# Each alternative of this pattern is a disguise; its group name says what it stands for.
DISGUISE = re.compile(
    r"(?P<at>\x20?[\[({<]\x20?(?:at|@)\x20?[\])}>]\x20?"
    r"|\x20at\x20(?=[a-z0-9-]+(?:\x20dot\x20[a-z0-9-]+)*(?:\x20dot\x20[a-z]{2,4}\b|\x20?[\[({<]\x20?dot)))"
    r"|(?P<dot>\x20?[\[({<]\x20?(?:dot|\.)\x20?[\])}>]\x20?|\x20dot\x20)"
    rf"|(?P<plus>\bplus\x20(?={_DIGIT}))"
    rf"|\b(?P<digit>{_DIGIT})(?:[\x20-](?={_DIGIT}\b)|\b)", re.IGNORECASE)
# What a text must hold for a disguise to matter: a bracketed or spelled at/dot, or two spelled digits in a row.
HINT = re.compile(rf"[\[({{<]\x20?(?:at|dot|@|\.)\x20?[\])}}>]|\x20dot\x20|{_DIGIT}[\x20-]{_DIGIT}", re.IGNORECASE)


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for chain in DOTTED.finditer(text):
        if chain[0].count(".") >= 3:
            for match in IP.finditer(text, *chain.span()):
                if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
                    yield match.span()


def _numbers(pattern: re.Pattern, text: str, least: int, most: int) -> Iterator[tuple[int, int, str]]:
    for match in pattern.finditer(text):
        digits = re.sub(r"[^0-9]", "", match[0])
        if least <= len(digits) <= most:
            yield *match.span(), digits


def plain_spans(text: str) -> list[Span]:
    """Undisguised personal data, by start and then kind."""
    found = [Span(*span, "email") for span in _emails(text)]
    found += [Span(*span, "ip") for span in _ips(text)]
    found += [Span(start, end, "card") for start, end, digits in _numbers(CARD, text, 14, 19) if _luhn(digits)]
    found += [Span(start, end, "phone") for start, end, _ in _numbers(PHONE, text, 10, 15)]
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))


@cache
def _look_alike_table() -> dict[int, str]:
    """Code points that stand for one ASCII character: the letters above, full-width forms, other scripts' digits."""
    table = {ord(char): plain for char, plain in LOOK_ALIKES.items()}
    table |= {0xFEE0 + point: chr(point) for point in range(0x21, 0x7F)}
    for point in range(0x80, 0x1_0000):
        if unicodedata.category(chr(point)) == "Nd":
            table[point] = str(unicodedata.digit(chr(point)))
    return table


class Undisguised(NamedTuple):
    """A text without disguises; ``pieces`` holds (start here, start and end in the source, whether copied)."""
    text: str
    pieces: list[tuple[int, int, int, bool]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        starts = [piece[0] for piece in self.pieces]
        here, source, _, copied = self.pieces[bisect_right(starts, start) - 1]
        first = source + (start - here) * copied
        here, source, source_end, copied = self.pieces[bisect_right(starts, end - 1) - 1]
        return first, source + end - here if copied else source_end


def undisguise(text: str) -> Undisguised | None:
    """``text`` with disguises undone, or None if it has none."""
    plain = text if text.isascii() else text.translate(_look_alike_table())
    if not HINT.search(plain):
        return None if plain == text else Undisguised(plain, [(0, 0, len(text), True)])
    parts, pieces, size, done = [], [], 0, 0
    for match in DISGUISE.finditer(plain):
        value = {"at": "@", "dot": ".", "plus": "+"}.get(match.lastgroup) or DIGIT_WORDS[match["digit"].lower()]
        if match.start() > done:
            pieces.append((size, done, match.start(), True))
            parts.append(plain[done:match.start()])
            size += match.start() - done
        end = match.end("digit") if match.lastgroup == "digit" else match.end()
        pieces.append((size, match.start(), end, False))
        parts.append(value)
        size, done = size + 1, match.end()
    if done < len(plain):
        pieces.append((size, done, len(plain), True))
        parts.append(plain[done:])
    return Undisguised("".join(parts), pieces)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans that only show once disguises are undone and that touch no plain span of their kind."""
    view = undisguise(text)
    if view is None:
        return []
    out = []
    for start, end, kind in plain_spans(view.text):
        first, last = view.source_span(start, end)
        if text[first:last] != view.text[start:end] and not any(
                own.kind == kind and own.start < last and first < own.end for own in plain):
            out.append(Span(first, last, kind))
    return out


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans count as one."""
    parts, done = [], 0
    for start, end, kind in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(docs: DataFrame, text_col: str = "text", redacted: bool = False) -> DataFrame:
    """``docs`` plus ``plain`` and ``spans`` (arrays of kind, start, end; code points, end exclusive).

    ``spans`` holds the plain and the disguised ones, by start and then kind.
    With ``redacted``, the text column has them replaced; a null text stays null.
    """
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        plain_rows, rows, texts = [], [], []
        for value in batch.column(text_col):
            text = value.as_py()
            plain = plain_spans(text or "")
            spans = sorted(plain + disguised_spans(text or "", plain),
                           key=lambda span: (span.start, KINDS.index(span.kind)))
            plain_rows.append([span._asdict() for span in plain])
            rows.append([span._asdict() for span in spans])
            if redacted:
                texts.append(redact(text, spans) if spans else text)
        out = {"plain": pa.array(plain_rows, span_type), "spans": pa.array(rows, span_type)}
        return out | ({"clean_text": pa.array(texts, pa.string())} if redacted else {})

    return with_columns(docs, f"plain {SPANS}, spans {SPANS}" + ", clean_text string" * redacted, search)
