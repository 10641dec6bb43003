"""Land responses into a warehouse's raw logs, each exactly once.

The four landing tables are stacked into one frame of responses.  Those that no
earlier batch has landed are decoded and appended to the raw logs.  Three small
tables record what became of them: ``landed_responses`` has one row per response
with the rows it gave, ``rejected_responses`` keeps the unusable ones with their
body and the reason, and ``landing_counts`` adds both up per run.

A batch writes its own partition everywhere and its ``landed_responses`` last, so
one that broke off is simply written again.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import LANDED_RESPONSES, REJECTED_RESPONSES, TABLES, column_names
from marketlake.session import new_work_dir, remove_folder
from marketlake.sources import payloads
from marketlake.sources.lake import read_parquet, write_table

if TYPE_CHECKING:
    from marketlake.plans.warehouse import Warehouse

LANDING_TABLES = ("price_payloads", "metadata_payloads", "sentiment_payloads", "candle_payloads")
RESPONSE_COLUMNS = ("run_id", "fetched_at", "http_status", "body", "coin_id", "symbol", "interval")
LANDED = "landed_responses"
REJECTED = "rejected_responses"
COUNTS = "landing_counts"
# Times enter a response's digest in full: two fetches may lie less than a millisecond apart.
_DIGEST_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def stack_responses(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of the landing tables in one frame (batch or stream), ``source`` naming their table."""
    stacked = None
    for name, rows in tables.items():
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in RESPONSE_COLUMNS]
        rows = rows.select(F.lit(name).alias("source"), *columns)
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def responses_of(stacked: DataFrame, name: str) -> DataFrame:
    """The rows of one landing table in its own columns."""
    return stacked.filter(F.col("source") == name).select(*column_names(TABLES[name]))


def _landed(wh: Warehouse) -> DataFrame:
    return read_parquet(wh.spark, f"{wh.root}/{LANDED}", LANDED_RESPONSES)


def next_batch(wh: Warehouse) -> str:
    """Name of the landing batch after the last complete one; a batch that broke off is written again."""
    return f"refresh-{_landed(wh).agg(F.count_distinct('batch')).first()[0] + 1}"


def new_responses(wh: Warehouse, batch: str) -> DataFrame:
    """Responses that no other batch landed, with their digest ``response``; equal rows are one response."""
    stacked = stack_responses({name: wh.read_landing(name) for name in LANDING_TABLES})
    digest = F.sha2(F.to_json(F.struct(*stacked.columns), _DIGEST_FORMAT), 256)
    known = _landed(wh).filter(F.col("batch") != batch).select("response")
    return stacked.withColumn("response", digest).dropDuplicates(["response"]).join(known, "response", "left_anti")


def land_responses(wh: Warehouse, batch: str | None = None) -> DataFrame:
    """Append the rows of all new responses to the raw logs; returns ``landing_counts``.

    There is one row per run that any landing table names, over all batches so
    far.  Without new responses the raw logs stay as they are.
    """
    batch = batch or next_batch(wh)
    # Written once, so that the steps below neither search for new responses nor read old ones again.
    scratch = new_work_dir(wh.spark, "arrived")
    write_table(new_responses(wh, batch), scratch)
    arrived = wh.spark.read.parquet(scratch)
    if not arrived.isEmpty():
        _land(wh, arrived, batch)
    remove_folder(wh.spark, scratch)
    return wh.write(landing_counts(_landed(wh)), COUNTS)


def _land(wh: Warehouse, arrived: DataFrame, batch: str) -> None:
    prices = responses_of(arrived, "price_payloads")
    metadata = wh.read_landing("metadata_payloads").join(prices.select("run_id").distinct(), "run_id", "left_semi")
    wh.land_rows(payloads.land_prices(prices, metadata.select(*column_names(TABLES["metadata_payloads"]))),
                 "raw_prices", batch)
    wh.land_rows(payloads.land_sentiment(responses_of(arrived, "sentiment_payloads")), "raw_sentiment", batch)
    wh.land_rows(payloads.land_candles(responses_of(arrived, "candle_payloads"), wh.read_landing("coin_pairs")),
                 "raw_ohlcv", batch)

    of_source = [arrived.filter(F.col("source") == name) for name in LANDING_TABLES]
    outcomes = payloads.payload_outcomes(*of_source, keep=("response", "body")).withColumn("batch", F.lit(batch))
    write_table(outcomes.filter(F.col("reason").isNotNull()).select(*column_names(REJECTED_RESPONSES)),
                f"{wh.root}/{REJECTED}", ["batch"], replace_partitions=True)
    # Written last of the batch: only now do its responses count as landed.
    write_table(outcomes.select(*column_names(LANDED_RESPONSES)), f"{wh.root}/{LANDED}", ["batch"],
                replace_partitions=True)


def landing_counts(landed: DataFrame) -> DataFrame:
    """Per run: responses, rejected ones, rows appended to each raw log, and candles that gave no row."""
    def rows(source: str) -> F.Column:
        return F.sum(F.when(F.col("source") == source, F.col("rows")).otherwise(0))

    return landed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        rows("price_payloads").alias("price_rows"),
        rows("sentiment_payloads").alias("sentiment_rows"),
        rows("candle_payloads").alias("candle_rows"),
        F.sum("dropped").alias("dropped_candles"))


def rejected_responses(wh: Warehouse) -> DataFrame:
    """The quarantine: unusable responses of all complete batches, with body and reason."""
    done = _landed(wh).select("batch").distinct()
    stored = read_parquet(wh.spark, f"{wh.root}/{REJECTED}", REJECTED_RESPONSES)
    return stored.join(done, "batch", "left_semi").drop("batch")
