"""Column functions over text: normalisation, tokens, sentences and log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything except ASCII letters and ASCII white space (space, tab, line
# feed, vertical tab, form feed, carriage return).
NON_LETTER = r"[^A-Za-z \t\n\u000B\f\r]"
WHITESPACE_RUN = r"[ \t\n\u000B\f\r]+"
# A sentence: a run of characters other than . ! ? and line feed, then the
# run of closing punctuation that follows it.
SENTENCE = r"[^.!?\n]+[.!?]*"
# Tokens for spelling: ASCII letters and apostrophes, original case.
SPELLING_TOKEN = r"[A-Za-z']+"
# Tokens for scoring: lower-case letters and apostrophes.
SCORING_TOKEN = r"[a-z']+"
LOG_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Delete all but ASCII letters and white space, then lower-case.

    ``don't`` becomes ``dont``, ``café`` becomes ``caf``; white space stays.
    """
    return F.lower(F.regexp_replace(_col(text), NON_LETTER, ""))


def split_words(normalized: Column | str) -> Column:
    """Non-empty pieces between runs of white space, as an array."""
    return F.filter(F.split(_col(normalized), WHITESPACE_RUN), lambda w: w != "")


def words(text: Column | str) -> Column:
    """Words of raw text: normalised, split on white space, empties dropped."""
    return split_words(normalize_text(text))


def raw_tokens(text: Column | str) -> Column:
    """Pieces of unnormalised text between runs of white space, empties dropped."""
    return split_words(text)


def strip_newlines(text: Column | str) -> Column:
    """Delete line feeds, putting nothing in their place; carriage returns stay."""
    return F.regexp_replace(_col(text), "\n", "")


def null_as_word(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit("null"))


def comment_summary(subreddit: Column | str, body: Column | str,
                    author: Column | str) -> Column:
    """``"subreddit","body","author"`` with values unescaped, null as ``null``."""
    return F.concat(F.lit('"'), null_as_word(subreddit), F.lit('","'), null_as_word(body),
                    F.lit('","'), null_as_word(author), F.lit('"'))


def log_level(line: Column | str) -> Column:
    """Text before the first comma or colon, or the whole line; kept unchanged."""
    return F.regexp_extract(_col(line), r"^([^,:]*)", 1)


def log_event_time(line: Column | str) -> Column:
    """Time after the first comma, read as ``EEE MMM dd HH:mm:ss zzz yyyy``.

    Spark's parser cannot read the weekday, so it is checked apart: it must
    be an English abbreviation that agrees with the parsed date.
    """
    line = _col(line)
    stamp = F.when(F.instr(line, ",") > 0,
                   F.substring(line, F.instr(line, ",") + 1, 1 << 30))
    weekday = F.substring(stamp, 1, 3)
    parsed = F.try_to_timestamp(F.substring(stamp, 5, 1 << 30),
                                F.lit("MMM dd HH:mm:ss zzz yyyy"))
    # The weekday names the calendar date as written, before any zone shift.
    written_date = F.try_to_timestamp(
        F.concat_ws(" ", F.substring(stamp, 5, 6), F.substring_index(stamp, " ", -1)),
        F.lit("MMM dd yyyy"))
    ok = ((F.substring(stamp, 4, 1) == " ")
          & weekday.isin(*LOG_WEEKDAYS)
          & (F.date_format(written_date, "EEE") == weekday))
    return F.when(ok, parsed)


def sentences(text: Column | str) -> Column:
    """Sentences of a text in order, trimmed of spaces, blanks dropped."""
    found = F.regexp_extract_all(_col(text), F.lit(SENTENCE), 0)
    return F.filter(F.transform(found, lambda s: F.btrim(s, F.lit(" "))), lambda s: s != "")
