"""Read lake tables by name, as batches or as streams.

A lake directory holds one Parquet table per name, stored as
``<lake_dir>/<name>.parquet`` -- either a single file or a folder of part
files.  Tables are always read with the declared schema from
:mod:`marketlake.schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.schemas import TABLES
from marketlake.session import is_directory, path_exists


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str,
               keep_partition_columns: bool = False) -> DataFrame:
    """Batch read of table ``name`` with its declared schema.

    A table stored in partition folders (for example ``fetched_date=...``)
    reads the same; its partition columns are dropped unless
    ``keep_partition_columns`` is set, for callers that filter on them to
    prune folders.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(lake_dir, name))
    if keep_partition_columns:
        return df
    return df.select(*TABLES[name].fieldNames())


def stream_table(spark: SparkSession, lake_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    A table stored as a folder is streamed as such, so new part files become
    new micro-batches.  A table stored as a single file is streamed from its
    parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(lake_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(lake_dir)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace_partitions: bool = False) -> None:
    """Write ``df`` as a Parquet table, replacing it (or only its touched partitions).

    Partitioned writes are preceded by a ``rebalance`` hint on the partition
    columns: adaptive execution then sizes the output files and splits an
    oversized partition instead of leaving one small file per task and
    partition value.  With ``replace_partitions``, ``df`` may read the table it
    is written to: the old partitions are replaced only after all rows are
    written.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if replace_partitions else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet folder this library wrote, with its schema.

    A folder written from an empty, partitioned DataFrame holds no data files
    and a folder not written yet does not exist; both read as an empty table.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
