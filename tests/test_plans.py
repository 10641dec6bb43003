"""Plan shapes that matter at scale: partial dedup, pushed filters, no Python in indicators."""

import contextlib
import io
import re

import pytest

from marketlake.plans import common, dashboard, jobs


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dedup_limits_rows_before_the_shuffle(spark, lake):
    plan = _plan(common.staged_candles(spark, lake))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_coin_filter_reaches_the_scan(spark, lake):
    plan = _plan(dashboard.coin_indicator_series(spark, lake, coin="aurelion"))
    assert "EqualTo(coin_id,aurelion)" in plan or "In(coin_id, [aurelion])" in plan


def test_recent_candle_filter_reaches_the_scan(spark, lake):
    plan = _plan(dashboard.recent_candles(spark, lake))
    assert "GreaterThanOrEqual(candle_ts" in plan


def test_indicators_stay_in_the_jvm(spark, lake):
    for plan in (_plan(common.indicator_rows(spark, lake)), _plan(jobs.compute_macd(spark, lake)),
                 _plan(jobs.backtest_signals(spark, lake))):
        assert "Pandas" not in plan and "EvalPython" not in plan


def test_indicator_windows_share_the_coin_shuffle(spark, lake):
    plan = _plan(common.indicator_rows(spark, lake))
    # Bars are aggregated by (coin, day); a single shuffle by coin alone then
    # serves every rolling window and running sum.
    assert len(re.findall(r"hashpartitioning\(coin_id#\d+, \d+\)", plan)) == 1


def test_top_k_reports_avoid_a_global_sort(spark, lake):
    assert "TakeOrderedAndProject" in _plan(jobs.refresh_top_movers(spark, lake))
    assert "TakeOrderedAndProject" in _plan(dashboard.latest_sentiment(spark, lake))


def test_small_pair_lookup_needs_no_shuffle_of_candles(spark, lake):
    plan = _plan(jobs.land_candle_payloads(spark, lake))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [
    dashboard.volatility_level, dashboard.volume_status, dashboard.band_position, dashboard.change_heatmap,
    dashboard.mover_alerts, dashboard.daily_market_breadth, dashboard.rsi_signal, dashboard.recent_indicators])
def test_indicator_jobs_stay_in_the_jvm(spark, lake, job):
    assert "Pandas" not in _plan(job(spark, lake))


def test_newest_runs_are_chosen_before_raw_rows_are_counted(spark, lake):
    plan = _plan(dashboard.recent_runs(spark, lake))
    semi = [m.start() for m in re.finditer(r"LeftSemi", plan)]
    assert len(semi) >= 3 and "TakeOrderedAndProject" in plan
