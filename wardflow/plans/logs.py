"""Load-run and ingestion log reports as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import logs
from ..sources.tables import SourceTables


def last_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Status, time and message of the latest load run."""
    return logs.last_load_run(SourceTables(spark, folder).pipeline_audit)


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """All recorded load runs, newest first."""
    return logs.audit_history(SourceTables(spark, folder).pipeline_audit)


def load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly runs, failures and the last successful run."""
    return logs.load_run_summary(SourceTables(spark, folder).pipeline_audit)


def latest_ingestion_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingested file name: loads and the latest load's time and row count."""
    return logs.latest_ingestion_per_file(SourceTables(spark, folder).ingestion_metadata)


LAST_LOAD_RUN_SQL = """
SELECT status, run_time, message FROM pipeline_audit
ORDER BY run_time DESC NULLS FIRST, id DESC LIMIT 1
"""

AUDIT_HISTORY_SQL = """
SELECT id, run_time, status, message FROM pipeline_audit ORDER BY run_time DESC NULLS FIRST, id DESC
"""

LOAD_RUN_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', run_time) AS DATE) AS month, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
       max(run_time) FILTER (WHERE status = 'SUCCESS') AS last_success
FROM pipeline_audit WHERE run_time IS NOT NULL GROUP BY 1
"""

LATEST_INGESTION_PER_FILE_SQL = """
SELECT file_name, count(*) AS loads,
       arg_max(id, (ingested_at, id)) AS last_id,
       max(ingested_at) AS last_ingested_at,
       arg_max(row_count, (ingested_at, id)) AS last_row_count
FROM ingestion_metadata GROUP BY file_name
"""
