"""Spelling correction and comment sentiment against a plain-Python version.

The brute-force version reads the same tables with pandas and applies the
rules literally: every unknown token is compared with every dictionary word.
"""

from __future__ import annotations

import re

import pandas as pd
import pytest

from commentstream.plans import sentiment
from conftest import duck, folders


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


class BruteForce:
    def __init__(self, folder: str):
        con = duck(folder)
        d = con.execute("SELECT word, freq FROM spelling_dictionary").df()
        self.freq = dict(zip(d.word.str.lower(), d.freq))
        lex = con.execute("SELECT word, weight, negates FROM sentiment_lexicon").df()
        self.weight = dict(zip(lex.word, lex.weight))
        self.negates = dict(zip(lex.word, lex.negates))
        self.cache: dict[str, str | None] = {}

    def fix(self, token: str) -> str | None:
        if token not in self.cache:
            best = None
            for word, freq in self.freq.items():
                dist = levenshtein(token, word)
                if dist <= 2 and (best is None or (dist, -freq, word) < best):
                    best = (dist, -freq, word)
            self.cache[token] = best[2] if best else None
        return self.cache[token]

    def correct(self, body: str | None, strict: bool = True) -> str | None:
        if body is None:
            return None
        out, missing = [], False
        pos = 0
        for m in re.finditer(r"[A-Za-z']+", body):
            out.append(body[pos:m.start()])
            tok = m.group(0)
            low = tok.lower()
            if low in self.freq:
                out.append(tok)
            else:
                fix = self.fix(low)
                if fix is None:
                    missing = True
                    out.append(tok)
                else:
                    out.append(fix[0].upper() + fix[1:] if tok[0].isascii() and tok[0].isupper() else fix)
            pos = m.end()
        out.append(body[pos:])
        return body if (strict and missing) else "".join(out)

    def sentence_score(self, sentence: str) -> int:
        total, neg = 0, False
        for tok in re.findall(r"[a-z']+", sentence.lower()):
            w = int(self.weight.get(tok, 0))
            total += -w if neg else w
            neg = bool(self.negates.get(tok, False))
        return max(-2, min(2, total))

    def sentiment(self, body: str | None) -> float | None:
        if body is None:
            return None
        corrected = self.correct(body)
        sents = [s.strip(" ") for s in re.findall(r"[^.!?\n]+[.!?]*", corrected)]
        scores = [self.sentence_score(s) for s in sents if s.strip(" ") != ""]
        return sum(scores) / len(scores) if scores else None


def bodies(folder: str) -> pd.DataFrame:
    from commentstream.plans.comments import PARSE_COMMENTS_SQL
    return duck(folder).execute(f"SELECT msg_id, body FROM ({PARSE_COMMENTS_SQL})").df()


def _clean(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.mark.parametrize("folder", folders())
def test_correct_spelling_matches_brute_force(spark, folder):
    brute = BruteForce(folder)
    expected = {int(r.msg_id): brute.correct(_clean(r.body)) for r in bodies(folder).itertuples()}
    got = {r["msg_id"]: r["corrected"] for r in sentiment.correct_spelling(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", folders())
def test_comment_sentiment_matches_brute_force(spark, folder):
    brute = BruteForce(folder)
    expected = {int(r.msg_id): brute.sentiment(_clean(r.body)) for r in bodies(folder).itertuples()}
    got = {r["msg_id"]: r["sentiment"] for r in sentiment.comment_sentiment(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert (got[key] is None) == (value is None), key
        if value is not None:
            assert got[key] == pytest.approx(value), key


@pytest.mark.parametrize("folder", folders()[:1])
def test_sql_function_equals_dataframe_score(spark, folder):
    via_sql = {r["msg_id"]: r["se_val"] for r in sentiment.sentiment_sql_function(spark, folder).collect()}
    direct = {r["msg_id"]: r["sentiment"] for r in sentiment.comment_sentiment(spark, folder).collect()}
    assert via_sql == direct


@pytest.mark.parametrize("folder", folders())
def test_join_path_for_large_lookups_matches_brute_force(spark, folder):
    """With a lookup bound of one entry every table counts as large, so the
    token-join path does the work; it must give the same results."""
    from commentstream.operators.sentiment import SentimentModel
    from commentstream.operators.spelling import Speller
    from commentstream.plans.common import comments, table

    brute = BruteForce(folder)
    c = comments(spark, folder, fields=("body",))
    speller = Speller(c.select("body"), table(spark, folder, "spelling_dictionary"), map_limit=1)
    assert not speller.fits_rows()
    corrected = dict(speller.apply_frame(c, "msg_id", "body", "fixed").select("msg_id", "fixed").collect())
    model = SentimentModel(c.select("body"), table(spark, folder, "spelling_dictionary"),
                           table(spark, folder, "sentiment_lexicon"), map_limit=1)
    assert not model.per_row()
    scores = dict(model.score_frame(c).select("msg_id", "sentiment").collect())
    for r in bodies(folder).itertuples():
        body = _clean(r.body)
        assert corrected[r.msg_id] == brute.correct(body), r.msg_id
        expected = brute.sentiment(body)
        assert (scores[r.msg_id] is None) == (expected is None), r.msg_id
        if expected is not None:
            assert scores[r.msg_id] == pytest.approx(expected), r.msg_id


def _label(score):
    if score is None:
        return None
    if score > 1:
        return "Very Positive"
    if score > 0:
        return "Positive"
    if score == 0:
        return "Neutral"
    if score >= -1:
        return "Negative"
    return "Very negative"


def comment_rows(folder: str) -> pd.DataFrame:
    from commentstream.plans.comments import PARSE_COMMENTS_SQL
    return duck(folder).execute(f"SELECT msg_id, ts, subreddit, author, body FROM ({PARSE_COMMENTS_SQL})").df()


@pytest.mark.parametrize("folder", folders())
def test_labels_and_windowed_sentiment_match_brute_force(spark, folder):
    brute = BruteForce(folder)
    rows = comment_rows(folder)
    rows["score"] = [brute.sentiment(_clean(b)) for b in rows.body]
    labels = dict((r["msg_id"], r["label"]) for r in sentiment.sentiment_label(spark, folder).collect())
    assert labels == {int(m): _label(_clean(s)) for m, s in zip(rows.msg_id, rows.score)}

    timed = rows[rows.ts.notna()].copy()
    timed["window_start"] = pd.to_datetime(timed.ts).dt.floor("2min")
    counts = {}
    for (w, lab), n in timed.assign(label=[_label(_clean(s)) for s in timed.score]) \
            .groupby(["window_start", "label"], dropna=False).size().items():
        counts[(w.to_pydatetime(), None if pd.isna(lab) else lab)] = n
    got = {(r["window_start"], r["label"]): r["n"] for r in sentiment.label_counts_by_window(spark, folder).collect()}
    assert got == counts

    means = {}
    for (w, cat), grp in timed.groupby(["window_start", "subreddit"], dropna=False):
        scores = [s for s in grp.score if _clean(s) is not None]
        means[(w.to_pydatetime(), None if pd.isna(cat) else cat)] = (
            len(scores), sum(scores) / len(scores) if scores else None)
    got = {(r["window_start"], r["category"]): (r["scored"], r["mean_sentiment"])
           for r in sentiment.category_sentiment_by_window(spark, folder).collect()}
    assert got.keys() == means.keys()
    for key, (n, mean) in means.items():
        assert got[key][0] == n
        assert (got[key][1] is None) == (mean is None)
        if mean is not None:
            assert got[key][1] == pytest.approx(mean)


@pytest.mark.parametrize("folder", folders())
def test_feed_matches_brute_force(spark, folder):
    brute = BruteForce(folder)
    rows = comment_rows(folder)
    live = rows[rows.ts.notna() & rows.author.notna() & (rows.author != "[deleted]")
                & rows.body.notna() & (rows.body != "[deleted]")]
    expected = set()
    for ts, sub, body in live[["ts", "subreddit", "body"]].itertuples(index=False):
        expected.add((pd.Timestamp(ts).to_pydatetime(), _clean(sub), body))
    got = sentiment.sentiment_feed(spark, folder).collect()
    assert {(r["ts"], r["subreddit"], r["body"]) for r in got} == expected
    assert len(got) == len(expected)
    for r in got:
        e = brute.sentiment(r["body"])
        assert (r["se_val"] is None) == (e is None)
        if e is not None:
            assert r["se_val"] == pytest.approx(e)
    values = [r["se_val"] for r in got if r["se_val"] is not None]
    assert values == sorted(values, reverse=True)
