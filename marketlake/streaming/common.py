"""Helpers for running streams to completion and rewriting sink partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import TABLES
from marketlake.sources.lake import read_parquet


def run_stream(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", once: bool = True, interval: str = "1 minute"):
    """Start ``stream`` with ``foreachBatch(apply)``.

    ``once`` processes everything available and returns when done (the
    catch-up run); otherwise the query keeps running on a processing-time
    trigger and is returned to the caller.
    """
    writer = (stream.writeStream.foreachBatch(apply).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def read_sink(spark: SparkSession, path: str, name: str | None = None, schema: str | None = None) -> DataFrame:
    """Read a sink folder in the declared columns of table ``name`` (or ``schema``).

    An absent sink, or one written from empty batches only, reads as an empty table.
    """
    if name is None:
        return read_parquet(spark, path, schema)
    struct = TABLES[name]
    return read_parquet(spark, path, struct).select(*[F.col(f.name).cast(f.dataType) for f in struct.fields])
