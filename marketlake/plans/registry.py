"""Every named job of the library by name, for command-line and scheduled runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import dashboard, jobs, publish, repair, warehouse
from marketlake.streaming import jobs as streams
from marketlake.streaming.refresh import refresh_stream

_DASHBOARD = (
    "latest_prices", "latest_sentiment", "recent_candles", "recent_indicators", "compare_coins",
    "coin_indicator_series", "volume_by_coin", "change_heatmap", "coin_list", "coins_by_rank", "last_refresh",
    "market_overview", "coin_cards", "mover_alerts", "coin_overview", "rsi_signal", "volatility_level",
    "volume_status", "band_position", "signal_summary", "recent_runs", "run_health", "run_duration_trend",
    "run_history", "daily_market_breadth", "venue_price_spread", "coin_rank_history", "desk_run_health",
)
_JOBS = (
    "land_price_payloads", "land_sentiment_payloads", "land_candle_payloads", "ingest_coin_metadata",
    "payload_rejects", "stage_prices", "stage_candles", "load_coin_dimension", "load_daily_bars",
    "daily_bars_by_feed", "dedup_raw_candles", "compute_daily_indicators", "replay_candle_staging",
    "replay_price_staging", "replay_coin_dimension", "refresh_top_movers", "refresh_market_summary",
    "log_run_audit", "sentiment_labels", "candle_quality_report", "late_candle_report", "candle_gaps",
    "candle_revisions", "feed_coverage", "compute_macd", "backtest_signals", "fill_daily_context",
    "refresh_sector_report",
)
_STREAMS = (
    "stream_land_candles", "stream_stage_candles", "stream_daily_bars", "stream_latest_prices",
    "stream_latest_sentiment", "stream_run_audit",
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    **{name: getattr(dashboard, name) for name in _DASHBOARD},
    **{name: getattr(jobs, name) for name in _JOBS},
    **{name: getattr(streams, name) for name in _STREAMS},
    "refresh_warehouse": warehouse.refresh_warehouse,
    "catch_up_warehouse": warehouse.catch_up_warehouse,
    "land_new_responses": warehouse.land_new_responses,
    "publish_dashboard": publish.publish_dashboard,
    "repair_unmapped_coins": repair.repair_unmapped_coins,
    "refresh_stream": refresh_stream,
}
