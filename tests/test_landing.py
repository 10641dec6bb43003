"""Landing each response once with counts and quarantine, and publishing the dashboard."""

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlake.plans import landing
from marketlake.plans.landing import land_responses, rejected_responses
from marketlake.plans.publish import dashboard_datasets, publish, publish_dashboard, published_dataset
from marketlake.plans.warehouse import Warehouse
from marketlake.schemas import TABLES
from tests.compare import assert_same_rows

T0 = datetime(2026, 10, 6, 1, 0, 0, 123456)
CANDLE = '[1790000000000,"1","2","0.5","1.5","7",0,"0",0,"0","0","0"]'

# Responses made up for this test.
PRICES = [("r1", T0, 200, '{"aurelion":{"usd":2.5},"belka":{"usd":null}}'), ("r2", T0, 429, "slow down")]
METADATA = [("r1", "aurelion", T0, 200, '{"symbol":"aur","name":"Aurelion"}'), ("r3", "aurelion", T0, 404, "{}")]
SENTIMENT = [("r1", T0, 200, '{"data":[{"value":"40"}]}'), ("r2", T0, 200, '{"data":[]}')]
CANDLES = [("r1", "AURUSDT", "1h", T0, 200, f"[{CANDLE},[1,2]]"), ("r2", "AURUSDT", "1h", T0, 200, "[[1],[2]]"),
           ("r2", "AURUSDT", "1h", T0 + timedelta(microseconds=1), 200, f"[{CANDLE}]")]


def write_lake(spark, root, candles=CANDLES):
    tables = {"price_payloads": PRICES, "metadata_payloads": METADATA, "sentiment_payloads": SENTIMENT,
              "candle_payloads": candles, "coin_pairs": [("AURUSDT", "aurelion")], "dag_runs": [],
              "raw_prices": [], "raw_sentiment": [], "raw_ohlcv": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows + rows[:1], TABLES[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture
def warehouse(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return Warehouse(spark, f"{root}/warehouse", base_lake=write_lake(spark, f"{root}/lake"))


def counts(rows):
    return {r.run_id: tuple(r)[1:] for r in rows.collect()}


EXPECTED = {"r1": (4, 0, 2, 1, 1, 1), "r2": (4, 3, 0, 0, 1, 2), "r3": (1, 1, 0, 0, 0, 0)}


def test_responses_land_once_with_counts_and_quarantine(spark, warehouse):
    assert counts(land_responses(warehouse)) == EXPECTED
    assert counts(land_responses(warehouse)) == EXPECTED
    raw = warehouse.read_raw("raw_ohlcv")
    assert raw.count() == raw.select("id").distinct().count() == 2
    names = {r.coin_id: (r.symbol, r["name"]) for r in warehouse.read_raw("raw_prices").collect()}
    assert names == {"aurelion": ("AUR", "Aurelion"), "belka": ("BEL", "Belka")}
    rejected = {(r.source, r.run_id, r.reason, r.body) for r in rejected_responses(warehouse).collect()}
    assert rejected == {
        ("price_payloads", "r2", "http_status", "slow down"), ("metadata_payloads", "r3", "http_status", "{}"),
        ("sentiment_payloads", "r2", "empty", '{"data":[]}'), ("candle_payloads", "r2", "empty", "[[1],[2]]")}

    # A grown table appends only the new response's rows.
    write_lake(spark, warehouse.base_lake, [*CANDLES, ("r3", "NEWUSDT", "1h", T0, 200, f"[{CANDLE}]")])
    assert counts(land_responses(warehouse)) == {**EXPECTED, "r3": (2, 1, 0, 0, 1, 0)}
    assert sorted(r.coin_id for r in warehouse.read_raw("raw_ohlcv").collect()) == ["aurelion", "aurelion", "newusdt"]


@pytest.mark.parametrize("step", ["raw_sentiment", landing.REJECTED, landing.LANDED, landing.COUNTS])
def test_landing_after_a_stop_repeats_nothing(warehouse, monkeypatch, step):
    def stop_at(write):
        def stopped(df, target, *args, **kwargs):
            if step in str(target):
                raise RuntimeError("stopped")
            return write(df, target, *args, **kwargs)
        return stopped

    with monkeypatch.context() as broken:
        broken.setattr(landing, "write_table", stop_at(landing.write_table))
        broken.setattr(warehouse, "append_batch", stop_at(warehouse.append_batch))
        broken.setattr(warehouse, "write", stop_at(warehouse.write))
        with pytest.raises(RuntimeError):
            land_responses(warehouse)
    assert counts(land_responses(warehouse)) == EXPECTED
    assert [warehouse.read_raw(n).count() for n in ("raw_prices", "raw_sentiment", "raw_ohlcv")] == [2, 1, 2]
    assert rejected_responses(warehouse).count() == 4


def test_dashboard_reads_only_stored_tables(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = publish_dashboard(spark, f"{data_root}/sf0.001", warehouse_dir=root)
    # The lake is gone: publishing again needs the warehouse alone.
    wh = Warehouse(spark, root, base_lake="/nowhere")
    datasets = dashboard_datasets(wh)
    assert_same_rows(publish(wh, datasets).toPandas(), first.toPandas())
    for name, data in datasets.items():
        assert_same_rows(published_dataset(wh, name).select(*data.columns).toPandas(), data.toPandas())
    assert not any("raw_" in path for data in datasets.values() for path in data.inputFiles())


def test_dashboard_of_an_empty_warehouse(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = publish(wh, dashboard_datasets(wh)).collect()
    assert len(rows) == 8 and {r.row_count for r in rows} == {0} and {r.newest for r in rows} == {None}
    assert published_dataset(wh, "coin_prices").count() == 0
