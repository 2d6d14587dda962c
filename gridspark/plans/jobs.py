"""The validation (VEE) job queue.

``vee_job_queue`` holds one row per job state: status 1 pending, 0 done,
2 failed, NULL unknown.  A job may appear in several rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.dates import ts_literal
from gridspark.operators.positions import sequential_positions
from gridspark.plans.loading import _existing
from gridspark.session import cut_lineage

PENDING, DONE, FAILED = 1, 0, 2
PROFILE_BLOCK, PROFILE_DAILY, PROFILE_BILLING = "LP", "ED", "EOB"


def pending_jobs(vee_job_queue: DataFrame, profile: str) -> DataFrame:
    """Every pending row of one profile, all columns as stored, repeats kept."""
    return vee_job_queue.where((F.col("profile") == profile) & (F.col("record_status") == PENDING))


def pending_block_jobs(vee_job_queue: DataFrame) -> DataFrame:
    """Pending load-profile validation jobs."""
    return pending_jobs(vee_job_queue, PROFILE_BLOCK)


def pending_daily_jobs(vee_job_queue: DataFrame) -> DataFrame:
    """Pending daily-energy validation jobs."""
    return pending_jobs(vee_job_queue, PROFILE_DAILY)


def pending_billing_jobs(vee_job_queue: DataFrame) -> DataFrame:
    """Pending end-of-billing-month validation jobs."""
    return pending_jobs(vee_job_queue, PROFILE_BILLING)


def pending_job_backlog(vee_job_queue: DataFrame, as_of) -> DataFrame:
    """Per profile: pending jobs, the oldest creation time, and jobs waiting over 24 hours."""
    when = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    cutoff = ts_literal((when - dt.timedelta(hours=24)).isoformat(sep=" "))
    rows = vee_job_queue.where(F.col("record_status") == PENDING)
    return rows.groupBy("profile").agg(
        F.count_distinct("job_id").alias("pending_jobs"),
        F.min("created_ts").alias("oldest_created_ts"),
        F.count_distinct(F.when(F.col("created_ts") < cutoff, F.col("job_id"))).alias("stale_jobs"),
    )


def failed_jobs_by_error(vee_job_queue: DataFrame) -> DataFrame:
    """Failed jobs per profile and error text, with the most attempts and the last update."""
    rows = vee_job_queue.where(F.col("record_status") == FAILED)
    return rows.groupBy("profile", "error_text").agg(
        F.count_distinct("job_id").alias("jobs"),
        F.max("attempts").alias("max_attempts"),
        F.max("updated_ts").alias("latest_ts"),
    )


def pending_job_list(vee_job_queue: DataFrame) -> DataFrame:
    """Each pending job once: its earliest pending creation time, profile and file."""
    rows = vee_job_queue.where(F.col("record_status") == PENDING)
    first = F.min(F.struct(
        F.col("created_ts").isNull(), F.col("created_ts"), F.col("profile"), F.col("file_name")))
    return rows.groupBy("job_id").agg(first.alias("_f"), F.min("created_ts").alias("created_ts")).select(
        "job_id", F.col("_f.profile").alias("profile"), F.col("_f.file_name").alias("file_name"), "created_ts")


def resume_pending_vee_jobs(vee_job_queue: DataFrame, claimed: DataFrame | None = None) -> DataFrame:
    """The resume list: each pending job once, numbered oldest first (ties by job id).

    With ``claimed`` (a DataFrame of ``job_id``), jobs already claimed by an
    earlier run are left out, so a restart never hands a job out twice.
    """
    jobs = pending_job_list(vee_job_queue)
    if claimed is not None:
        jobs = jobs.join(claimed.select("job_id"), "job_id", "left_anti")
    return sequential_positions(
        jobs, [F.asc_nulls_last("created_ts"), F.asc("job_id")], "queue_position"
    ).select("job_id", "profile", "file_name", "created_ts", "queue_position")


def claim_pending_jobs(spark, vee_job_queue: DataFrame, claims_path: str) -> DataFrame:
    """Claim every pending job not yet claimed, recording the claims at ``claims_path``.

    The claims table is the queue's marker: one row per claimed job with the
    claim time, written under its claim run.  Only after that write commits is
    the run appended to a log beside it (``<claims_path>_runs``); claims of
    unlogged runs (a stop while writing) do not count, so those jobs are
    claimed again by the next run and none is lost.  A rerun reads the logged
    claims first, so no job is claimed twice.  Returns the newly claimed jobs
    with their queue positions.
    """
    runs_path = claims_path.rstrip("/") + "_runs"
    runs_schema = T.StructType([T.StructField("claim_run", T.StringType())])
    claims_schema = T.StructType([
        T.StructField("job_id", T.LongType()), T.StructField("profile", T.StringType()),
        T.StructField("file_name", T.StringType()), T.StructField("claimed_at", T.TimestampType()),
        T.StructField("claim_run", T.StringType()),
    ])
    runs = _existing(spark, runs_path, runs_schema)
    claims = _existing(spark, claims_path, claims_schema)
    claimed = None
    if runs is not None and claims is not None:
        claimed = claims.join(F.broadcast(runs.distinct()), "claim_run", "left_semi").select("job_id")
    batch = cut_lineage(resume_pending_vee_jobs(vee_job_queue, claimed))
    run = uuid.uuid4().hex
    (
        batch.select("job_id", "profile", "file_name", F.current_timestamp().alias("claimed_at"),
                     F.lit(run).alias("claim_run"))
        .write.mode("append").partitionBy("claim_run").parquet(claims_path)
    )
    spark.createDataFrame([(run,)], runs_schema).write.mode("append").parquet(runs_path)
    return batch


# -- reference SQL (DuckDB), each for the report's default parameters --------------------

PENDING_BLOCK_JOBS_SQL = "SELECT * FROM vee_job_queue WHERE profile = 'LP' AND record_status = 1"
PENDING_DAILY_JOBS_SQL = "SELECT * FROM vee_job_queue WHERE profile = 'ED' AND record_status = 1"
PENDING_BILLING_JOBS_SQL = "SELECT * FROM vee_job_queue WHERE profile = 'EOB' AND record_status = 1"

PENDING_JOB_BACKLOG_SQL = """
SELECT profile, count(DISTINCT job_id) AS pending_jobs, min(created_ts) AS oldest_created_ts,
       count(DISTINCT job_id) FILTER (WHERE created_ts < TIMESTAMP '2025-01-11 00:00:00') AS stale_jobs
FROM vee_job_queue WHERE record_status = 1
GROUP BY profile
"""

FAILED_JOBS_BY_ERROR_SQL = """
SELECT profile, error_text, count(DISTINCT job_id) AS jobs, max(attempts) AS max_attempts,
       max(updated_ts) AS latest_ts
FROM vee_job_queue WHERE record_status = 2
GROUP BY ALL
"""

RESUME_PENDING_VEE_JOBS_SQL = """
WITH firsts AS (
  SELECT job_id, profile, file_name, created_ts,
         row_number() OVER (PARTITION BY job_id
                            ORDER BY created_ts NULLS LAST, profile NULLS FIRST, file_name NULLS FIRST) AS rn
  FROM vee_job_queue WHERE record_status = 1
)
SELECT job_id, profile, file_name, created_ts,
       CAST(row_number() OVER (ORDER BY created_ts NULLS LAST, job_id) AS INTEGER) AS queue_position
FROM firsts WHERE rn = 1
"""
