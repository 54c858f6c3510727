"""Reports over the event log of load tasks (one row per task attempt).

The log may deliver an event twice; identical rows count once, so every report first
reduces the log to distinct events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.session import use_utc


def task_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events of the task log ``task_runs``."""
    return use_utc(spark).read.parquet(f"{folder.rstrip('/')}/task_runs.parquet").dropDuplicates()


def _ts(value: dt.datetime) -> F.Column:
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")))


def _seconds(start: str, end: str) -> F.Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def recent_task_runs(spark: SparkSession, folder: str,
                     as_of: dt.datetime = dt.datetime(2024, 4, 30), days: int = 7) -> DataFrame:
    """Task runs started in the ``days`` before ``as_of``."""
    ev = task_events(spark, folder)
    end = _ts(as_of)
    start = _ts(as_of - dt.timedelta(days=days))
    return (ev.where((F.col("period_start_time") >= start) & (F.col("period_start_time") < end))
            .select("event_id", "task_key", "job_id", "run_id", "compute", "period_start_time",
                    "table_name", "status"))


def failed_task_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, failures, latest status and latest failure per job, task and table."""
    ev = task_events(spark, folder)
    failed = F.col("status") == "FAILED"
    return ev.groupBy("job_id", "task_key", "table_name").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failures"),
        F.max_by("status", F.struct("period_start_time", "event_id")).alias("last_status"),
        F.max(F.when(failed, F.col("period_start_time"))).alias("last_failure"))


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each job run: RUNNING, FAILED (a task's last attempt failed) or SUCCESS."""
    ev = task_events(spark, folder)
    last = ev.groupBy("job_id", "run_id", "task_key", "table_name").agg(
        F.max_by("status", F.struct("period_start_time", "event_id")).alias("_last"))
    last_failed = last.groupBy("job_id", "run_id").agg(F.max((F.col("_last") == "FAILED").cast("int"))
                                                       .alias("_lf"))
    runs = ev.groupBy("job_id", "run_id").agg(
        F.min("period_start_time").alias("run_start"),
        F.when(F.count_if(F.col("period_end_time").isNull()) > 0, F.lit(None))
        .otherwise(F.max("period_end_time")).alias("run_end"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "FAILED").alias("failed_attempts"),
        F.max((F.col("status") == "RUNNING").cast("int")).alias("_running"))
    outcome = (F.when(F.col("_running") == 1, "RUNNING").when(F.col("_lf") == 1, "FAILED")
               .otherwise("SUCCESS"))
    return runs.join(last_failed, ["job_id", "run_id"]).select(
        "job_id", "run_id", "run_start", F.col("run_end").cast("timestamp").alias("run_end"),
        "attempts", "failed_attempts", outcome.alias("outcome"))


def task_duration_stats(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Attempts, mean and approximate median and 95th percentile duration per task."""
    ev = task_events(spark, folder).where(F.col("period_end_time").isNotNull())
    d = _seconds("period_start_time", "period_end_time")
    q = F.percentile_approx(d, [0.5, 0.95], accuracy)
    return ev.groupBy("task_key").agg(F.count(F.lit(1)).alias("attempts"), F.avg(d).alias("mean_seconds"),
                                      q.alias("_q")).select(
        "task_key", "attempts", "mean_seconds", F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p95_seconds"))


def daily_records_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Records processed per target table and UTC day, from successful attempts."""
    ev = task_events(spark, folder).where(F.col("status") == "SUCCESS")
    return ev.groupBy("table_name", F.to_date("period_start_time").alias("day")).agg(
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("job_id").alias("jobs"))


def stale_tables(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2024, 4, 30),
                 max_age: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per job and table: the last successful load when it is older than ``max_age``."""
    ev = task_events(spark, folder).where(F.col("period_start_time") < _ts(as_of))
    last = ev.groupBy("job_id", "table_name").agg(
        F.max(F.when(F.col("status") == "SUCCESS", F.col("period_end_time"))).alias("last_success"))
    hours = F.floor((F.unix_micros(_ts(as_of)) - F.unix_micros("last_success")) / F.lit(3_600_000_000))
    return (last.where(F.col("last_success").isNull() | (F.col("last_success") < _ts(as_of - max_age)))
            .select("job_id", "table_name", "last_success", hours.cast("bigint").alias("hours_since")))


def compute_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Task seconds, attempts and failures per compute resource and UTC day."""
    ev = task_events(spark, folder).where(F.col("period_end_time").isNotNull())
    return ev.groupBy("compute", F.to_date("period_start_time").alias("day")).agg(
        F.sum(_seconds("period_start_time", "period_end_time")).alias("task_seconds"),
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == "FAILED").alias("failed"))




# Expected-result SQL (DuckDB dialect, over a view named task_runs) used to test the reports.
RECENT_TASK_RUNS_SQL = """
SELECT DISTINCT event_id, task_key, job_id, run_id, compute, period_start_time, table_name, status
FROM task_runs
WHERE period_start_time >= TIMESTAMPTZ '2024-04-23 00:00:00+00'
  AND period_start_time < TIMESTAMPTZ '2024-04-30 00:00:00+00'
"""

FAILED_TASK_SUMMARY_SQL = """
WITH ev AS (SELECT DISTINCT * FROM task_runs)
SELECT job_id, task_key, table_name, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       arg_max(status, (period_start_time, event_id)) AS last_status,
       max(period_start_time) FILTER (WHERE status = 'FAILED') AS last_failure
FROM ev GROUP BY job_id, task_key, table_name
"""

DAILY_RECORDS_PROCESSED_SQL = """
WITH ev AS (SELECT DISTINCT * FROM task_runs)
SELECT table_name, CAST(period_start_time AS DATE) AS day,
       CAST(coalesce(sum(records_processed), 0) AS BIGINT) AS records,
       count(*) AS attempts, count(DISTINCT job_id) AS jobs
FROM ev WHERE status = 'SUCCESS' GROUP BY 1, 2
"""

COMPUTE_USAGE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM task_runs WHERE period_end_time IS NOT NULL)
SELECT compute, CAST(period_start_time AS DATE) AS day,
       sum(epoch_us(period_end_time) - epoch_us(period_start_time)) / 1e6 AS task_seconds,
       count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failed
FROM ev GROUP BY 1, 2
"""

RUN_OUTCOMES_SQL = """
WITH ev AS (SELECT DISTINCT * FROM task_runs),
last AS (
  SELECT job_id, run_id, task_key, table_name, arg_max(status, (period_start_time, event_id)) AS s
  FROM ev GROUP BY ALL),
lf AS (SELECT job_id, run_id, bool_or(s = 'FAILED') AS last_failed FROM last GROUP BY ALL)
SELECT ev.job_id, ev.run_id, min(period_start_time) AS run_start,
       CASE WHEN count(*) FILTER (WHERE period_end_time IS NULL) > 0 THEN NULL
            ELSE max(period_end_time) END AS run_end,
       count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failed_attempts,
       CASE WHEN bool_or(status = 'RUNNING') THEN 'RUNNING'
            WHEN any_value(lf.last_failed) THEN 'FAILED' ELSE 'SUCCESS' END AS outcome
FROM ev JOIN lf USING (job_id, run_id) GROUP BY ev.job_id, ev.run_id
"""

STALE_TABLES_SQL = """
WITH ev AS (SELECT DISTINCT * FROM task_runs WHERE period_start_time < TIMESTAMPTZ '2024-04-30 00:00:00+00'),
last AS (SELECT job_id, table_name, max(period_end_time) FILTER (WHERE status = 'SUCCESS') AS last_success
         FROM ev GROUP BY ALL)
SELECT job_id, table_name, last_success,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-04-30 00:00:00+00') - epoch_us(last_success)) / 3600e6) AS BIGINT)
         AS hours_since
FROM last
WHERE last_success IS NULL OR last_success < TIMESTAMPTZ '2024-04-29 00:00:00+00'
"""
