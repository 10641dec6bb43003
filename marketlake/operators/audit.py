"""Run audit and run-health views.

``run_audit`` records one row per scheduler run with its status, the rows
it added to the raw logs and its duration.  Row counts come from the raw
logs themselves: each log's ids are deduplicated per run (re-landed copies
count once) and the three counts are added up.  Both aggregations combine
partially before their shuffles, so a run with very many rows does not land
in a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions import formatting as fmt
from marketlake.functions.timecols import seconds_between, seconds_of_day
from marketlake.operators.keyed import latest_by, newest_first
from marketlake.schemas import PIPELINE_AUDIT, column_names

# Scheduler states and the audit status each one records.
STATUS_BY_STATE = {"success": "SUCCESS", "failed": "FAILED"}
OTHER_STATUS = "RUNNING"


def records_per_run(raw_prices: DataFrame, raw_sentiment: DataFrame, raw_ohlcv: DataFrame) -> DataFrame:
    """``(run_id, records)``: distinct ids per raw log and run, summed over the logs."""
    ids = (
        raw_prices.select("run_id", F.lit(0).alias("log"), "id")
        .unionByName(raw_sentiment.select("run_id", F.lit(1).alias("log"), "id"))
        .unionByName(raw_ohlcv.select("run_id", F.lit(2).alias("log"), "id"))
        .filter(F.col("run_id").isNotNull() & F.col("id").isNotNull())
    )
    return ids.distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))


def run_status(state) -> F.Column:
    """Audit status of a scheduler state: SUCCESS, FAILED, else RUNNING."""
    expr = None
    for state_value, status in STATUS_BY_STATE.items():
        cond = F.col(state) == state_value
        expr = F.when(cond, status) if expr is None else expr.when(cond, status)
    return expr.otherwise(OTHER_STATUS)


def _distinct_runs(dag_runs: DataFrame) -> DataFrame:
    return latest_by(dag_runs.filter(F.col("run_id").isNotNull()), ["run_id"],
                     newest_first("started_at", "ended_at"))


def newest_runs(dag_runs: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` scheduler runs that :func:`recent_runs` will show, in the same order."""
    return _distinct_runs(dag_runs).orderBy(F.col("started_at").desc_nulls_first(), F.col("run_id").asc()).limit(limit)


def run_audit(dag_runs: DataFrame, records: DataFrame) -> DataFrame:
    """``pipeline_audit`` rows: one per distinct scheduler run."""
    joined = _distinct_runs(dag_runs).join(records, "run_id", "left")
    return joined.select(
        "run_id",
        F.col("started_at").alias("run_at"),
        run_status("state").alias("status"),
        F.coalesce(F.col("records"), F.lit(0)).cast("int").alias("records_fetched"),
        seconds_between("started_at", "ended_at").alias("duration_seconds"),
    ).select(*column_names(PIPELINE_AUDIT))


def recent_runs(audit: DataFrame, limit: int = config.RECENT_RUNS_LIMIT) -> DataFrame:
    """The newest ``limit`` audit rows: run_at descending with NULL first, ties by run_id."""
    return audit.orderBy(F.col("run_at").desc_nulls_first(), F.col("run_id").asc()).limit(limit)


def _display_order_key():
    # min_by on this struct picks the first row of recent_runs order:
    # NULL run_at first, then the newest run_at, then the smallest run_id.
    run_at = F.col("run_at")
    day = F.datediff(F.to_date(run_at), F.lit("1970-01-01").cast("date"))
    return F.struct(
        run_at.isNotNull().alias("has_time"),
        (-day).alias("neg_day"),
        (-seconds_of_day(run_at)).alias("neg_time"),
        F.col("run_id"),
    )


def run_health(recent: DataFrame) -> DataFrame:
    """Health figures over recent runs; no row when there are none."""
    agg = recent.agg(
        F.count(F.lit(1)).cast("int").alias("total_runs"),
        F.count_if(F.col("status") == "SUCCESS").cast("int").alias("success_runs"),
        F.avg("duration_seconds").alias("avg_duration"),
        F.sum("records_fetched").cast("bigint").alias("total_records"),
        F.min_by(F.struct("status", "run_at"), _display_order_key()).alias("last"),
    ).filter(F.col("total_runs") > 0)
    rate = F.col("success_runs") * 100.0 / F.col("total_runs")
    return agg.select(
        "total_runs", "success_runs", rate.alias("success_rate"), "avg_duration", "total_records",
        F.col("last.status").alias("last_status"), F.col("last.run_at").alias("last_run_at"),
        F.when(rate >= 80, "good").when(rate >= 50, "warning").otherwise("bad").alias("tier"),
    )


def run_duration_trend(recent: DataFrame) -> DataFrame:
    """Recent runs oldest first with duration and a success flag."""
    return (recent.select("run_id", "run_at", "duration_seconds",
                          F.coalesce(F.col("status") == "SUCCESS", F.lit(False)).alias("is_success"))
            .orderBy(F.col("run_at").asc_nulls_first(), "run_id"))


def run_history(recent: DataFrame) -> DataFrame:
    """Recent runs with formatted start time and duration, in recent_runs order."""
    return recent.select(
        "run_id", fmt.datetime_text("run_at").alias("run_at_text"), "status", "records_fetched",
        fmt.seconds_text("duration_seconds").alias("duration_text"),
    )


def desk_run_health(dag_runs: DataFrame) -> DataFrame:
    """Per desk (the run id's prefix): run counts by kind and state, and missed hours.

    Run ids read ``<desk>__scheduled__<hour>`` or ``<desk>__manual__<time>``.
    ``missed_hours`` counts the hours between a desk's first and last
    scheduled hour that have no scheduled run.  Grouping by desk combines
    partially before the shuffle.
    """
    parts = F.split(F.col("run_id"), "__")
    kind = F.get(parts, 1)
    hour = F.to_timestamp_ntz(F.substring(F.get(parts, 2), 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    runs = dag_runs.filter(F.col("run_id").isNotNull()).dropDuplicates(["run_id"]).select(
        F.get(parts, 0).alias("desk"), kind.alias("kind"), "state",
        F.when(kind == "scheduled", hour).alias("scheduled_hour"),
        seconds_between("started_at", "ended_at").alias("duration"),
    )
    agg = runs.groupBy("desk").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("kind") == "scheduled").alias("scheduled_runs"),
        F.count_if(F.col("kind") == "manual").alias("manual_runs"),
        F.count_if(F.col("state") == "success").alias("success_runs"),
        F.count_if(F.col("state") == "failed").alias("failed_runs"),
        F.count_if(~F.col("state").isin("success", "failed")).alias("running_runs"),
        F.avg("duration").alias("avg_duration"),
        F.min("scheduled_hour").alias("first_hour"),
        F.max("scheduled_hour").alias("last_hour"),
        F.count_distinct("scheduled_hour").alias("scheduled_hours"),
    )
    span = (seconds_between("first_hour", "last_hour") / 3600.0 + 1).cast("bigint")
    return agg.select(
        "desk", "runs", "scheduled_runs", "manual_runs", "success_runs", "failed_runs", "running_runs",
        (F.col("success_runs") * 100.0 / F.col("runs")).alias("success_rate"),
        "avg_duration", "first_hour", "last_hour",
        F.coalesce(span - F.col("scheduled_hours"), F.lit(0)).cast("bigint").alias("missed_hours"),
    )
