"""Every job runs on a lake whose tables are all empty, with the one-row reports still one row."""

import tempfile

import pytest

from marketlake.schemas import TABLES
from tests.jobs_by_name import JOBS

LAKE_TABLES = ("raw_ohlcv", "raw_prices", "raw_sentiment", "price_payloads", "metadata_payloads",
               "sentiment_payloads", "candle_payloads", "coin_pairs", "dag_runs")
# Jobs that return rows even so: one-row reports, and one row for each dashboard dataset.
ROWS = {"refresh_market_summary": 1, "last_refresh": 1, "market_overview": 1, "publish_dashboard": 8}


@pytest.fixture(scope="module")
def empty_lake(spark):
    lake = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in LAKE_TABLES:
        spark.createDataFrame([], TABLES[name]).coalesce(1).write.parquet(f"{lake}/{name}.parquet")
    return lake


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_lake(spark, empty_lake, name):
    rows = JOBS[name](spark, empty_lake).collect()
    assert len(rows) == ROWS.get(name, 0)


def test_one_row_reports_on_empty_lake(spark, empty_lake):
    overview = JOBS["market_overview"](spark, empty_lake).first()
    assert overview.asDict() == {"total_market_cap_text": "N/A", "dominance_text": "N/A",
                                 "total_volume_text": "N/A", "fear_greed_value": 0, "fear_greed_label": "N/A"}
    summary = JOBS["refresh_market_summary"](spark, empty_lake).first()
    assert summary.total_market_cap is None and summary.fear_greed_score is None
