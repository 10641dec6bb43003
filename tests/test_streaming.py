"""Streaming jobs over many micro-batches, with late files and restarts, equal the batch jobs."""

import os
import random
import tempfile
from datetime import datetime

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from marketlake.schemas import TABLES
from marketlake.plans import dashboard, jobs
from marketlake.sources.lake import read_table
from marketlake.streaming import jobs as streams
from marketlake.streaming.common import read_sink
from marketlake.streaming.refresh import refresh_stream_job
from marketlake.plans.warehouse import Warehouse


def _split_table(src_lake, dst_lake, name, parts, seed=0, by="fetched_at"):
    """Write table ``name`` as ``parts`` files, cut by ``by`` (or randomly) and written in shuffled order."""
    table = pq.read_table(f"{src_lake}/{name}.parquet").to_pandas()
    if by is None:
        table = table.sample(frac=1.0, random_state=seed)
    else:
        table = table.sort_values(by, kind="stable")
    chunks = [table.iloc[len(table) * i // parts: len(table) * (i + 1) // parts] for i in range(parts)]
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    folder = f"{dst_lake}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    paths = []
    for k, i in enumerate(order):
        path = f"{folder}/part-{k:03d}.parquet"
        chunks[i].to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        paths.append(path)
    return paths


def _copy_table(src_lake, dst_lake, name):
    pq.write_table(pq.read_table(f"{src_lake}/{name}.parquet"), f"{dst_lake}/{name}.parquet")


def _same(a, b):
    cols = a.columns
    b = b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def small_lake(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stage_candles_and_bars_over_shuffled_batches(spark, small_lake):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_table(small_lake, work, "raw_ohlcv", 6, seed=3)
    streams.stage_candles_stream(spark, work, f"{work}/stg", f"{work}/ckpt", fact_sink=f"{work}/fact",
                                 max_files_per_trigger=1)
    stg = spark.read.parquet(f"{work}/stg").select(*jobs.stage_candles(spark, small_lake).columns)
    _same(stg, jobs.stage_candles(spark, small_lake))
    fact = spark.read.parquet(f"{work}/fact").select(*jobs.load_daily_bars(spark, small_lake).columns)
    _same(fact, jobs.load_daily_bars(spark, small_lake))


def test_restart_neither_loses_nor_repeats(spark, small_lake):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    paths = _split_table(small_lake, src, "candle_payloads", 4, seed=1)
    _copy_table(small_lake, work, "coin_pairs")
    os.makedirs(f"{work}/candle_payloads.parquet")
    for p in paths[:2]:
        os.link(p, f"{work}/candle_payloads.parquet/{os.path.basename(p)}")
    _copy_table(small_lake, work, "raw_ohlcv")
    streams.land_candles_stream(spark, work, f"{work}/wh", f"{work}/ckpt", max_files_per_trigger=1)
    for p in paths[2:]:
        os.link(p, f"{work}/candle_payloads.parquet/{os.path.basename(p)}")
    streams.land_candles_stream(spark, work, f"{work}/wh", f"{work}/ckpt", max_files_per_trigger=1)
    streams.land_candles_stream(spark, work, f"{work}/wh", f"{work}/ckpt", max_files_per_trigger=1)
    landed = streams.landed_candles(spark, f"{work}/wh")
    base_max = spark.read.parquet(f"{small_lake}/raw_ohlcv.parquet").agg({"id": "max"}).first()[0]
    assert landed.agg({"id": "min"}).first()[0] > base_max
    assert landed.select("id").distinct().count() == landed.count()
    _same(landed.select(*streams.LANDED_CANDLE_COLUMNS), jobs.land_candle_payloads(spark, small_lake))


def test_latest_rows_and_audit_over_batches(spark, small_lake):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("raw_prices", "raw_sentiment", "raw_ohlcv"):
        _split_table(small_lake, work, name, 5, seed=7)
    _copy_table(small_lake, work, "dag_runs")
    streams.latest_prices_stream(spark, work, f"{work}/lp", f"{work}/c1", max_files_per_trigger=1)
    _same(Warehouse(spark, f"{work}/lp").read("latest_prices"), dashboard.latest_prices(spark, small_lake))
    streams.latest_sentiment_stream(spark, work, f"{work}/ls", f"{work}/c2", max_files_per_trigger=1)
    _same(spark.read.parquet(f"{work}/ls"), dashboard.latest_sentiment(spark, small_lake))
    streams.run_audit_stream(spark, work, f"{work}/ids", f"{work}/audit", f"{work}/c3", max_files_per_trigger=1)
    _same(read_sink(spark, f"{work}/audit", "pipeline_audit"), jobs.log_run_audit(spark, small_lake))


def test_audit_counts_copies_once_across_batches(spark, odd_lake):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("raw_prices", "raw_sentiment", "raw_ohlcv"):
        _split_table(odd_lake, work, name, 4, seed=11, by=None)
    _copy_table(odd_lake, work, "dag_runs")
    raw = pq.read_table(f"{odd_lake}/raw_ohlcv.parquet").to_pandas()
    assert raw["id"].duplicated().any()
    streams.run_audit_stream(spark, work, f"{work}/ids", f"{work}/audit", f"{work}/ckpt", max_files_per_trigger=1)
    _same(read_sink(spark, f"{work}/audit", "pipeline_audit"), jobs.log_run_audit(spark, odd_lake))


def _split_landing_by_runs(src_lake, dst_dir, parts):
    """Write the four landing tables as ``parts`` files each, cut at the same run boundaries.

    Runs are ordered by their first fetch time over all four tables, so file k
    of every table holds the k-th group of whole runs.
    """
    from marketlake.plans.landing import LANDING_TABLES

    tables = {name: pq.read_table(f"{src_lake}/{name}.parquet").to_pandas() for name in LANDING_TABLES}
    firsts = pd.concat([t[["run_id", "fetched_at"]] for t in tables.values()]).groupby("run_id")["fetched_at"].min()
    order = firsts.sort_values(kind="stable").index.tolist()
    group = {run: i * parts // len(order) for i, run in enumerate(order)}
    files = []
    for k in range(parts):
        batch = []
        for name, table in tables.items():
            folder = f"{dst_dir}/{name}.parquet"
            os.makedirs(folder, exist_ok=True)
            path = f"{folder}/part-{k:03d}.parquet"
            table[table["run_id"].map(group) == k].to_parquet(path, index=False)
            os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
            batch.append(path)
        files.append(batch)
    return files


def test_refresh_stream_over_run_batches_with_restart(spark, small_lake):
    from marketlake.plans.reference_sql import STREAM_WAREHOUSE_INDICATORS
    from tests.compare import assert_same_rows, duckdb_result

    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split_landing_by_runs(small_lake, src, 4)
    for name in ("raw_ohlcv", "raw_prices", "raw_sentiment", "coin_pairs", "dag_runs"):
        _copy_table(small_lake, work, name)

    def link(batches):
        for batch in batches:
            for path in batch:
                folder = f"{work}/{os.path.basename(os.path.dirname(path))}"
                os.makedirs(folder, exist_ok=True)
                os.link(path, f"{folder}/{os.path.basename(path)}")

    link(files[:2])
    refresh_stream_job(spark, work, f"{work}/wh", f"{work}/ckpt", max_files_per_trigger=1)
    link(files[2:])
    refresh_stream_job(spark, work, f"{work}/wh", f"{work}/ckpt", max_files_per_trigger=1)
    wh = Warehouse(spark, f"{work}/wh")
    raw = wh.read("raw_ohlcv")
    assert raw.select("id").distinct().count() == raw.count()
    assert_same_rows(wh.read("agg_daily").toPandas(), duckdb_result(small_lake, STREAM_WAREHOUSE_INDICATORS))


def test_run_over_midnight_counts_in_full(spark):
    """A run whose rows carry two dates and arrive in two batches counts both (rows made up for the test)."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    times = [datetime(2026, 10, 1, 23, 59, 50), datetime(2026, 10, 2, 0, 0, 10)]
    schemas = {n: TABLES[n] for n in ("raw_prices", "raw_ohlcv", "raw_sentiment", "dag_runs")}
    spark.createDataFrame([("r", times[0], times[1], "success")],
                          "run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, state string").select(
        *[F.col(f.name) if f.name in ("run_id", "started_at", "ended_at", "state") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in schemas["dag_runs"].fields]).write.parquet(f"{work}/dag_runs.parquet")
    for name in ("raw_prices", "raw_ohlcv"):
        spark.createDataFrame([], schemas[name]).write.parquet(f"{work}/{name}.parquet")
    for i, at in enumerate(times):
        row = spark.createDataFrame([(i + 1, "r", 40, "Fear", at)],
                                    "id bigint, run_id string, value int, value_classification string, fetched_at timestamp_ntz")
        row.select(*[F.col(f.name).cast(f.dataType) for f in schemas["raw_sentiment"].fields]).write.mode(
            "append").parquet(f"{work}/raw_sentiment.parquet")
        streams.run_audit_stream(spark, work, f"{work}/ids", f"{work}/audit", f"{work}/ckpt")
    row = read_sink(spark, f"{work}/audit", "pipeline_audit").first()
    assert (row.run_id, row.records_fetched, row.duration_seconds) == ("r", 2, 20.0)


def test_first_load_that_broke_off_is_done_again(spark, small_lake, monkeypatch):
    from marketlake.streaming import refresh as streaming_refresh

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with monkeypatch.context() as broken:
        broken.setattr(streaming_refresh, "publish_reports", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_stream_job(spark, small_lake, f"{work}/wh", f"{work}/ckpt")
    refresh_stream_job(spark, small_lake, f"{work}/wh", f"{work}/ckpt")
    from marketlake.plans.reference_sql import STREAM_WAREHOUSE_INDICATORS
    from tests.compare import assert_same_rows, duckdb_result
    assert_same_rows(Warehouse(spark, f"{work}/wh").read("agg_daily").toPandas(),
                     duckdb_result(small_lake, STREAM_WAREHOUSE_INDICATORS))


def test_refresh_goes_on_after_the_last_complete_step(spark, small_lake, monkeypatch):
    from marketlake.plans.reference_sql import STREAM_WAREHOUSE_INDICATORS
    from marketlake.streaming import refresh as streaming_refresh
    from tests.compare import assert_same_rows, duckdb_result

    work, applied = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    apply_batch, audit_runs = streaming_refresh.apply_landing_batch, streaming_refresh._audit

    def noted(wh, rows, step, *args):
        applied.append([r[0] for r in rows.groupBy("run_id").agg(F.min("fetched_at")).orderBy("min(fetched_at)").collect()])
        apply_batch(wh, rows, step, *args)

    monkeypatch.setattr(streaming_refresh, "apply_landing_batch", noted)
    with monkeypatch.context() as broken:
        # The second step stops after all but its audit is written.
        broken.setattr(streaming_refresh, "_audit", lambda *args: 1 / 0 if len(applied) == 2 else audit_runs(*args))
        with pytest.raises(Exception, match="division by zero"):
            refresh_stream_job(spark, small_lake, f"{work}/wh", f"{work}/ckpt", runs_per_step=16)
    refresh_stream_job(spark, small_lake, f"{work}/wh", f"{work}/ckpt", runs_per_step=16)
    assert [len(runs) for runs in applied] == [16, 16, 16, 14] and applied[1] == applied[2]
    landed = spark.read.parquet(f"{small_lake}/candle_payloads.parquet").groupBy("run_id").agg(F.min("fetched_at").alias("t"))
    assert len({run for runs in applied for run in runs}) == landed.count()
    assert_same_rows(Warehouse(spark, f"{work}/wh").read("agg_daily").toPandas(),
                     duckdb_result(small_lake, STREAM_WAREHOUSE_INDICATORS))


def test_latest_prices_survive_a_stop_while_writing(spark, small_lake, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{small_lake}/raw_prices.parquet").write.parquet(f"{work}/raw_prices.parquet")
    streams.latest_prices_stream(spark, work, f"{work}/lp", f"{work}/c1")
    whole = Warehouse(spark, f"{work}/lp").read("latest_prices").toPandas()
    row = spark.read.parquet(f"{small_lake}/raw_prices.parquet").limit(1).withColumns({
        "price_usd": F.lit(7.5), "fetched_at": F.lit("2027-01-01").cast("timestamp_ntz")})
    row.write.mode("append").parquet(f"{work}/raw_prices.parquet")

    def stopped(wh, df, name):
        df.limit(1).write.mode("overwrite").parquet(f"{wh.new_version(name)}/half")
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "write", stopped)
        with pytest.raises(Exception, match="stopped"):
            streams.latest_prices_stream(spark, work, f"{work}/lp", f"{work}/c1")
    assert len(Warehouse(spark, f"{work}/lp").read("latest_prices").toPandas()) == len(whole)
    streams.latest_prices_stream(spark, work, f"{work}/lp", f"{work}/c1")
    got = Warehouse(spark, f"{work}/lp").read("latest_prices").toPandas()
    assert len(got) == len(whole) and (got.price_usd == 7.5).sum() == 1
