"""URL rules by host-suffix and path-prefix expressions, in DataFrame functions only.

A rule names a host and the start of a path, such as ``example.com/en/``; it
fits the host itself, all its subdomains and every path that begins so. Each
distinct host and path expands into the expressions a rule could have, which
meet the rules in an equi-join on a short hash prefix. The full digest then
confirms the match and the longest rule wins.

Defined results for odd input:

* a null url, or one without ``://``, has an empty host and path and gets the
  default verdict;
* of rules with equally long texts the longer host wins, then ``block``;
* repeated urls are judged once and every row gets the result; other columns
  pass through; empty pages or rules give empty or default results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT_HASH = 8  # hex digits that take part in the join
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url_col: str = "url"):
    """Columns for the host (A-Z lower-cased) and the path of a url."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _digest(expression):
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Each row of ``pages`` as ``page`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. Only label
    counts and path lengths that occur among the rules are expanded; those two
    sets are bounded by the longest rule.
    """
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                      F.collect_set(F.length("path")).alias("lengths"),
                      F.coalesce(F.max(F.length("path")), F.lit(0)).alias("longest")).first()
    host, path = host_and_path(url_col)
    urls = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path")).withColumn(
        "start", F.substring("path", 1, shape.longest))

    n_labels = F.size(F.split("host", r"\."))
    suffixes = F.array_compact(F.array(*(
        F.when(n_labels >= n, F.substring_index("host", ".", -n)) for n in sorted(shape.labels))))
    prefixes = F.array_compact(F.array(*(
        F.when(F.length("start") >= n, F.substring("start", 1, n)) for n in sorted(shape.lengths))))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    candidates = (urls.select("host", "start").distinct()
                  .select("host", "start", F.explode(expressions).alias("expression"))
                  .withColumn("digest", _digest("expression"))
                  .withColumn("short", F.substring("digest", 1, SHORT_HASH)))

    rule, page_key = F.concat("host", "path"), F.concat("host", "start")
    keyed = rules.select(rule.alias("rule"), F.length("host").alias("host_length"), "verdict",
                         _digest(rule).alias("rule_digest")).withColumn(
        "short", F.substring("rule_digest", 1, SHORT_HASH))
    best = F.max(F.struct(F.length("rule"), "host_length", "verdict", "rule")).alias("best")
    judged = (candidates.join(keyed, "short").where("digest = rule_digest")
              .groupBy("host", "start").agg(best)
              .select(page_key.alias("key"), "best.rule", "best.verdict"))
    # A key of its own lets adaptive execution split the pages of one very large site.
    return urls.withColumn("key", page_key).join(judged, "key", "left").select(
        "page", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
