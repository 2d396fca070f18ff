"""Document collections: appending rows as documents and reading them back.

A collection is a target path plus a format. ``json`` stores one JSON
document per line with null fields kept; ``parquet`` stores typed columns;
any other format (for example a document-store connector) receives the
caller's options unchanged. Writes are partition-parallel appends, never
row-at-a-time inserts through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JSON_DEFAULTS = {"ignoreNullFields": "false"}


def write_documents(frame: DataFrame, target: str, collection: str | None = None,
                    fmt: str = "json", options: dict[str, str] | None = None,
                    mode: str = "append") -> None:
    """Appends every row of ``frame`` as one document.

    ``collection`` names a sub-collection: a sub-folder for file formats,
    the ``collection`` option for connectors. ``options`` are the caller's
    write options (write concern, compression, ...), applied as given.
    """
    opts = {**(JSON_DEFAULTS if fmt == "json" else {}), **(options or {})}
    writer = frame.write.mode(mode).format(fmt)
    if fmt in ("json", "parquet", "orc", "text", "csv"):
        path = f"{target.rstrip('/')}/{collection}" if collection else target
        writer.options(**opts).save(path)
    else:
        if collection:
            opts.setdefault("collection", collection)
        writer.options(**opts).save()


def read_documents(spark: SparkSession, target: str, schema: T.StructType,
                   collection: str | None = None, fmt: str = "json") -> DataFrame:
    """A stored collection with the given schema."""
    path = f"{target.rstrip('/')}/{collection}" if collection else target
    return spark.read.schema(schema).format(fmt).load(path)
