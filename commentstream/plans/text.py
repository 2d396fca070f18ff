"""Plans over the subtitle corpus and the server log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentstream.functions.text import log_event_time, log_level
from commentstream.operators import aggregates, subtitles, words
from commentstream.operators.windows import sliding_sum
from commentstream.plans.common import table

SUBTITLE_WORDS_CTE = """
WITH occ AS (
  SELECT line_no, unnest(regexp_split_to_array(
      lower(regexp_replace(line, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g')), '[ \\t\\n\\x0B\\f\\r]+')) AS word
  FROM subtitle_lines
),
kept AS (SELECT * FROM occ WHERE word <> '' AND word NOT IN (SELECT word FROM topic_words))"""


def subtitle_words(spark: SparkSession, folder: str) -> DataFrame:
    """``line_no, word`` for every unlisted word of the subtitle corpus."""
    occ = words.word_occurrences(table(spark, folder, "subtitle_lines"), "line", ("line_no",))
    return words.filter_word_list(occ, table(spark, folder, "topic_words"), keep=False)


def subtitle_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return words.count_words(subtitle_words(spark, folder))


SUBTITLE_WORD_COUNTS_SQL = SUBTITLE_WORDS_CTE + "\nSELECT word, count(*) AS n FROM kept GROUP BY word"


def subtitle_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.top_words(subtitle_word_counts(spark, folder), 50)


SUBTITLE_TOP_WORDS_SQL = SUBTITLE_WORDS_CTE + """
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank
FROM (SELECT word, count(*) AS n FROM kept GROUP BY word) ORDER BY n DESC, word LIMIT 50"""


def filter_word_list(spark: SparkSession, folder: str, keep: bool = False) -> DataFrame:
    occ = words.word_occurrences(table(spark, folder, "subtitle_lines"), "line", ("line_no",))
    return words.filter_word_list(occ, table(spark, folder, "topic_words"), keep=keep)


FILTER_WORD_LIST_SQL = SUBTITLE_WORDS_CTE + "\nSELECT line_no, word FROM kept"


def subtitle_long_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return words.long_tokens(table(spark, folder, "subtitle_lines"), "line", 2)


SUBTITLE_LONG_TOKENS_SQL = """
SELECT line_no, token FROM (
  SELECT line_no, unnest(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+')) AS token FROM subtitle_lines)
WHERE length(token) >= 2"""


def read_subtitle_text(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "subtitle_lines").select("line_no", "line")


READ_SUBTITLE_TEXT_SQL = "SELECT line_no, line FROM subtitle_lines"


def batch_log_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.log_level_counts(table(spark, folder, "server_log"))


BATCH_LOG_LEVEL_COUNTS_SQL = """
SELECT regexp_extract(line, '^([^,:]*)', 1) AS level, count(*) AS n FROM server_log GROUP BY 1"""


def log_levels_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per level over 2-minute windows sliding every 2 seconds."""
    lines = table(spark, folder, "server_log")
    timed = lines.select(log_level("line").alias("level"), log_event_time("line").alias("ts"))
    return sliding_sum(timed, "ts", "2 minutes", "2 seconds", ["level"])


LOG_LEVELS_SLIDING_SQL = """
WITH timed AS (
  SELECT regexp_extract(line, '^([^,:]*)', 1) AS level,
         try_strptime(substr(line, instr(line, ',') + 1), '%a %b %d %H:%M:%S UTC %Y') AS ts
  FROM server_log WHERE instr(line, ',') > 0
),
slid AS (
  SELECT level, make_timestamp((CAST(floor(epoch(ts) / 2) AS BIGINT) - k) * 2000000) AS window_start,
         make_timestamp((CAST(floor(epoch(ts) / 2) AS BIGINT) - k + 60) * 2000000) AS window_end
  FROM timed, range(0, 60) r(k) WHERE ts IS NOT NULL
)
SELECT window_start, window_end, level, count(*) AS n FROM slid GROUP BY ALL"""


def subtitle_cues(spark: SparkSession, folder: str) -> DataFrame:
    """Timed cues of the subtitle corpus, so that spoken text can be found by time."""
    return subtitles.subtitle_cues(table(spark, folder, "subtitle_lines"))


SUBTITLE_CUES_SQL = """
WITH marked AS (
  SELECT line_no, line, regexp_full_match(
      line, '[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}') AS timing
  FROM subtitle_lines),
grouped AS (
  SELECT *, count(*) FILTER (timing OR line = '') OVER (ORDER BY line_no) AS part FROM marked),
cues AS (
  SELECT max(line_no) FILTER (timing) AS line_no, max(line) FILTER (timing) AS t,
         coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT timing), '') AS text
  FROM grouped GROUP BY part HAVING bool_or(timing))
SELECT line_no,
       ((t[1:2]::BIGINT * 60 + t[4:5]::BIGINT) * 60 + t[7:8]::BIGINT) * 1000 + t[10:12]::BIGINT AS start_ms,
       ((t[18:19]::BIGINT * 60 + t[21:22]::BIGINT) * 60 + t[24:25]::BIGINT) * 1000 + t[27:29]::BIGINT AS end_ms,
       text
FROM cues"""
