"""Schemas of the records the jobs read and write.

The comment record has 22 flat fields. Numbers and flags that no job computes
on stay text, exactly as they appeared in the JSON; ``ups`` and ``score`` are
integers. ``ts`` is the event time that windows use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of one comment, in record order.
COMMENT_FIELDS = (
    "ups", "body", "score_hidden", "name", "link_id", "downs", "created_utc",
    "score", "author", "distinguished", "id", "archived", "parent_id",
    "subreddit", "author_flair_css_class", "author_flair_text", "gilded",
    "retrieved_on", "controversiality", "subreddit_id", "edited",
)
INT_FIELDS = ("ups", "score")

# JSON is first read with every field as text: Spark turns a quoted number
# into null for an integer field, while a text field keeps any JSON value.
RAW_COMMENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in COMMENT_FIELDS])

COMMENT_SCHEMA = T.StructType(
    [T.StructField(name, T.IntegerType() if name in INT_FIELDS else T.StringType(), True)
     for name in COMMENT_FIELDS]
    + [T.StructField("ts", T.TimestampType(), True)])

# A message as stored on a comment topic.
TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("msg_value", T.BinaryType(), True),
    T.StructField("broker_ts", T.TimestampType(), False),
])

COMMENT_DUMP_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])

COURSE_VIEWS_SCHEMA = T.StructType([
    T.StructField("view_id", T.LongType(), False),
    T.StructField("tick", T.IntegerType(), False),
    T.StructField("course_key", T.IntegerType(), True),
    T.StructField("viewed_at", T.TimestampType(), False),
])
COURSES_SCHEMA = T.StructType([
    T.StructField("course_key", T.IntegerType(), False),
    T.StructField("course_name", T.StringType(), False),
])
CHAPTERS_SCHEMA = T.StructType([
    T.StructField("chapter_id", T.IntegerType(), False),
    T.StructField("course_id", T.IntegerType(), False),
])
COURSE_TITLES_SCHEMA = T.StructType([
    T.StructField("course_id", T.IntegerType(), False),
    T.StructField("title", T.StringType(), False),
])
CHAPTER_VIEWS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("chapter_id", T.IntegerType(), False),
    T.StructField("date_and_time", T.StringType(), True),
])
SERVER_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])
SUBTITLE_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])
TOPIC_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType(), False)])
SENTIMENT_LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("weight", T.IntegerType(), False),
    T.StructField("negates", T.BooleanType(), False),
])
SPELLING_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("freq", T.LongType(), False),
])

TABLE_SCHEMAS = {
    "comment_messages": TOPIC_SCHEMA,
    "comment_dump": COMMENT_DUMP_SCHEMA,
    "course_views": COURSE_VIEWS_SCHEMA,
    "courses": COURSES_SCHEMA,
    "chapters": CHAPTERS_SCHEMA,
    "course_titles": COURSE_TITLES_SCHEMA,
    "chapter_views": CHAPTER_VIEWS_SCHEMA,
    "server_log": SERVER_LOG_SCHEMA,
    "subtitle_lines": SUBTITLE_LINES_SCHEMA,
    "topic_words": TOPIC_WORDS_SCHEMA,
    "sentiment_lexicon": SENTIMENT_LEXICON_SCHEMA,
    "spelling_dictionary": SPELLING_DICTIONARY_SCHEMA,
}
