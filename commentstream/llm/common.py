"""Small helpers the operators share: intermediate tables and batch-wise columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commentstream.session import run_folder

ROWS_AT_ONCE = 1000

Compute = Callable[[pa.RecordBatch], dict[str, pa.Array]]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``; llm tables keep whatever columns their files have."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once below the shared checkpoint folder, then read back.

    Cuts the lineage: a lost executor costs a re-read, never a recomputation,
    and every later use sees the same rows.
    """
    path = run_folder(frame.sparkSession, f"llm/{name}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``rows`` rows."""
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def with_columns(frame: DataFrame, schema: str, compute: Compute, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """``frame`` plus the columns of ``schema``, computed at most ``rows_at_once`` rows at a time.

    ``compute`` gets a batch and returns an array per new column, so memory does
    not grow with partitions.
    New columns replace existing ones of the same name.
    """
    added = frame.sparkSession.createDataFrame([], schema).schema
    names = added.names
    frame = frame.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, rows_at_once)):
            new = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(new[name] for name in names)], [*batch.schema.names, *names])
        pa.default_memory_pool().release_unused()  # the worker may stay idle for long

    return frame.mapInArrow(run, StructType([*frame.schema.fields, *added.fields]))


def text_or_empty(column: str):
    return F.coalesce(F.col(column), F.lit(""))
