"""Results do not depend on the session time zone: lake times are UTC wall-clock values."""

import pytest

from marketlake.plans import dashboard, jobs

JOBS = [jobs.land_candle_payloads, jobs.late_candle_report, jobs.log_run_audit, jobs.load_daily_bars,
        dashboard.run_history, dashboard.last_refresh]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_same_rows_in_any_session_time_zone(spark, lake, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(map(str, job(spark, lake).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
