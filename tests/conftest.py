"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; the small ``odd`` folder (nulls, repeats, broken rows) sits beside
them when present.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from commentstream.session import build_session

TABLES = ("comment_messages", "comment_dump", "course_views", "courses", "chapters", "course_titles",
          "chapter_views", "server_log", "subtitle_lines", "topic_words", "sentiment_lexicon",
          "spelling_dictionary")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folders() -> list[str]:
    root = data_root()
    names = ["sf0.001"]
    if os.path.isdir(os.path.join(os.path.dirname(root.rstrip("/")), "odd")):
        names.append("../odd")
    elif os.path.isdir(os.path.join(root, "odd")):
        names.append("odd")
    return [os.path.normpath(os.path.join(root, n)) for n in names]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="commentstream-test-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def normalise(frame: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples: timestamps naive UTC, NaN as a marker, floats rounded."""
    frame = frame.copy()
    for col in frame.columns:
        if str(frame[col].dtype).startswith("datetime64"):
            series = pd.to_datetime(frame[col])
            if series.dt.tz is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            frame[col] = series
    frame = frame.astype(object).where(pd.notna(frame), None)

    def cell(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v)
        if hasattr(v, "to_pydatetime"):
            return v.to_pydatetime()
        return v

    return sorted((tuple(cell(v) for v in row) for row in frame.itertuples(index=False)), key=repr)
