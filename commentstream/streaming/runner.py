"""Running streaming queries to durable tables.

Every streaming job here writes through ``foreachBatch`` into a folder of its
run under the shared checkpoint root (``spark.checkpoint.dir``). Each micro
batch lands in its own ``batch_id=N`` folder, written with overwrite: a batch
replayed after a failure rewrites its own folder instead of adding rows, and
Spark commits the source offsets only after the write returns. Together with
the checkpoint this gives exactly-once results and restart after the loss of
the driver or any executor.

Output modes:

* ``append``: each batch holds new final rows; the table is all batches.
* ``complete``: each batch holds the whole result; the table is the last batch.
* ``update``: each batch holds changed rows; the table is the latest version
  of each key across batches.

A job processes what its source holds and returns; with ``StreamRun.every`` set
it keeps running on that interval until its query is stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentstream.session import run_folder
from commentstream.sources.documents import write_documents


FILE_FORMATS = ("parquet", "orc", "json", "csv")


@dataclass
class StreamRun:
    """One streaming job: its folder, its trigger and where its rows go.

    ``every`` (like ``10 seconds``) keeps the job running. Rows go below
    ``root`` as Parquet, or to ``target`` in the format ``fmt`` with the
    caller's ``options``: a folder for file formats, one sub-folder a batch. A
    connector (a document store, say) gets each batch as an append; a batch
    replayed after a failure is sent again, so let it replace rows by key.
    """

    root: str
    every: str | None = None
    target: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @property
    def to_files(self) -> bool:
        return self.fmt in FILE_FORMATS

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return self.target.rstrip("/") if self.target else f"{self.root}/output"

    @classmethod
    def new(cls, spark: SparkSession, job: str) -> "StreamRun":
        return cls(run_folder(spark, job))

    @classmethod
    def at(cls, spark: SparkSession, job: str, root: "str | StreamRun | None") -> "StreamRun":
        """The run given, the one in the folder ``root`` (resumed from its checkpoint), or a new one."""
        if isinstance(root, StreamRun):
            return root
        return cls(root.rstrip("/")) if root else cls.new(spark, job)

    def write(self, frame: DataFrame, batch_id: int) -> None:
        """Stores one batch's rows."""
        if self.to_files:
            write_documents(frame, self.output, f"batch_id={batch_id}", self.fmt, self.options, mode="overwrite")
        else:
            write_documents(frame, "", None, self.fmt, self.options)


def batch_writer(run: StreamRun, transform: Callable[[DataFrame, int], DataFrame] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each batch, transformed, in ``run``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if transform is None:
            run.write(batch, batch_id)
            return
        # Transforms may read the micro batch more than once; keep it for the write.
        batch.persist()
        try:
            run.write(transform(batch, batch_id), batch_id)
        finally:
            batch.unpersist()

    return write


def start(stream: DataFrame, run: StreamRun, output_mode: str = "append",
          transform: Callable[[DataFrame, int], DataFrame] | None = None,
          query_name: str | None = None):
    """Starts ``stream`` writing into ``run``; returns the StreamingQuery.

    Without ``run.every`` it processes what the source holds, in as many
    batches as its rate limits allow, and stops.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", run.checkpoint)
              .foreachBatch(batch_writer(run, transform)))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=run.every) if run.every else writer.trigger(availableNow=True)
    return writer.start()


def run_available(stream: DataFrame, run: StreamRun, output_mode: str = "append",
                  transform: Callable[[DataFrame, int], DataFrame] | None = None) -> None:
    """Processes everything the source holds now, then returns; with ``run.every``, runs until stopped."""
    query = start(stream, run, output_mode, transform)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_output(spark: SparkSession, run: StreamRun, schema=None, output_mode: str = "append",
                keys: Sequence[str] = ()) -> DataFrame:
    """The job's result table as a batch DataFrame (see the module notes)."""
    if not run.to_files:
        return spark.read.format(run.fmt).options(**run.options).load()
    reader = spark.read.format(run.fmt)
    if schema is not None:
        reader = reader.schema(schema.add("batch_id", "long") if "batch_id" not in schema.names
                               else schema)
    batches = reader.load(run.output)
    if output_mode == "complete":
        last = batches.agg(F.max("batch_id")).scalar()
        return batches.where(F.col("batch_id") == last).drop("batch_id")
    if output_mode == "update":
        others = [c for c in batches.columns if c not in keys and c != "batch_id"]
        latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("__v"))
        return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in others])
    return batches.drop("batch_id")


def console_report(stream: DataFrame, output_mode: str = "complete", rows: int = 20,
                   truncate: bool = True, processing_time: str | None = None):
    """Prints the current result on each trigger (the whole table in complete
    mode, at most ``rows`` rows); returns the running StreamingQuery."""
    writer = (stream.writeStream.outputMode(output_mode).format("console")
              .option("numRows", str(rows)).option("truncate", str(truncate).lower()))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
