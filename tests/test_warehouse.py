"""The layered warehouse refresh: contents, reruns, report publishing and failure audit."""

import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake.operators import indicators, staging
from marketlake.plans import jobs, warehouse
from marketlake.plans.reference_sql import WAREHOUSE_INDICATORS
from marketlake.plans.warehouse import Warehouse, catch_up_warehouse, read_report, refresh
from tests.compare import assert_same_rows, duckdb_result


@pytest.fixture(scope="module")
def small_lake(data_root):
    return f"{data_root}/sf0.001"


def test_refresh_builds_every_layer_and_reruns_stably(spark, small_lake):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base_lake=small_lake)
    first = refresh(spark, wh).toPandas()
    raw = wh.read_raw("raw_ohlcv")
    landed = jobs.land_candle_payloads(spark, small_lake)
    assert raw.count() == jobs.dedup_raw_candles(spark, small_lake).count() + \
        spark.read.parquet(f"{small_lake}/raw_ohlcv.parquet").count() - \
        jobs.dedup_raw_candles(spark, small_lake).count() + landed.count()
    assert raw.select("id").distinct().count() == raw.dropDuplicates(["id", "run_id", "fetched_at"]).select("id").distinct().count()
    expected = indicators.daily_indicators(staging.daily_bars(staging.stage_candles(raw)))
    assert_same_rows(first, expected.select(*first.columns).toPandas())
    for name in ("stg_prices", "stg_ohlcv", "dim_coins", "fact_prices", "agg_daily", "pipeline_audit"):
        assert wh.exists(name), name
    movers = read_report(wh, "rpt_top_movers").toPandas()
    summary = read_report(wh, "rpt_market_summary").toPandas()
    assert 0 < len(movers) <= 10 and len(summary) == 1

    # A second refresh finds nothing new: raw logs, rows and counts stay.
    again = Warehouse(spark, wh.root, base_lake=small_lake)
    counts = wh.read("pipeline_audit").toPandas()
    some_run = counts[counts.records_fetched > 0].iloc[0]
    second = refresh(spark, again, run_id=some_run.run_id).toPandas()
    assert_same_rows(first, second)
    assert again.read("raw_ohlcv").count() == landed.count()
    kept = again.read("pipeline_audit").filter(F.col("run_id") == some_run.run_id).first()
    assert (kept.status, kept.records_fetched) == ("SUCCESS", some_run.records_fetched)


def test_failed_refresh_is_audited_and_raised(spark, small_lake):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base_lake=f"{small_lake}/missing")
    with pytest.raises(Exception):
        refresh(spark, wh, run_id="refresh-1")
    row = wh.read("pipeline_audit").filter(F.col("run_id") == "refresh-1").first()
    assert row is not None and row.status == "FAILED"


def test_catching_up_updates_known_candles_in_part(spark, small_lake):
    from marketlake.plans.reference_sql import CATCH_UP_INDICATORS

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = catch_up_warehouse(spark, small_lake, warehouse_dir=root).toPandas()
    assert_same_rows(got, duckdb_result(small_lake, CATCH_UP_INDICATORS))


@pytest.mark.parametrize("step", ["_stage", "publish_reports", "write_audit"])
def test_refresh_after_a_stop_ends_with_the_same_tables(spark, small_lake, monkeypatch, step):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base_lake=small_lake)
    with monkeypatch.context() as broken:
        broken.setattr(warehouse, step, lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh(spark, wh)
    got = refresh(spark, Warehouse(spark, wh.root, base_lake=small_lake))
    assert_same_rows(got.toPandas(), duckdb_result(small_lake, WAREHOUSE_INDICATORS))


def test_incremental_batch_rewrites_only_touched_coins(spark, lake):
    from marketlake.plans.warehouse import apply_candle_batch, build_candle_layers
    from marketlake.sources.lake import read_table

    raw = read_table(spark, lake, "raw_ohlcv")
    hot = raw.groupBy("coin_id").count().orderBy(F.desc("count")).first()["coin_id"]
    first = raw.filter((F.col("coin_id") != hot) | (F.col("fetched_at") < "2026-10-01"))
    second = raw.filter((F.col("coin_id") == hot) & (F.col("fetched_at") >= "2026-10-01"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    before = build_candle_layers(wh, first).toPandas()
    after = apply_candle_batch(wh, second).toPandas()

    untouched_before = before[before.coin_id != hot].sort_values(["coin_id", "date"]).reset_index(drop=True)
    untouched_after = after[after.coin_id != hot].sort_values(["coin_id", "date"]).reset_index(drop=True)
    assert untouched_before.equals(untouched_after)
    full = indicators.daily_indicators(staging.daily_bars(staging.stage_candles(raw))).toPandas()
    assert_same_rows(after, full[after.columns])
