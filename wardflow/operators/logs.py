"""Reports over the two control logs: load runs and file ingestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_start


def newest_first(audit: DataFrame) -> list[F.Column]:
    """Run order of the audit log: latest run_time first (NULL first), then larger id."""
    return [F.desc_nulls_first("run_time"), F.desc("id")]


def audit_history(audit: DataFrame) -> DataFrame:
    return audit.select("id", "run_time", "status", "message").orderBy(*newest_first(audit))


def last_load_run(audit: DataFrame) -> DataFrame:
    """The latest run, for a dashboard's last-refreshed caption (top-1, no full sort)."""
    return audit.orderBy(*newest_first(audit)).limit(1).select("status", "run_time", "message")


def load_run_summary(audit: DataFrame) -> DataFrame:
    runs = audit.where(F.col("run_time").isNotNull())
    return (
        runs.groupBy(month_start(F.col("run_time").cast("date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("runs"),
             F.count(F.when(F.col("status") == "SUCCESS", 1)).alias("successful_runs"),
             F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed_runs"),
             F.max(F.when(F.col("status") == "SUCCESS", F.col("run_time"))).alias("last_success"))
        .orderBy("month")
    )


def latest_ingestion_per_file(ingestions: DataFrame) -> DataFrame:
    """Per file name: loads and the latest load (by time, then larger id)."""
    latest = F.max(F.struct("ingested_at", "id", "row_count")).alias("latest")
    return (
        ingestions.groupBy("file_name").agg(F.count(F.lit(1)).alias("loads"), latest)
        .select("file_name", "loads", F.col("latest.id").alias("last_id"),
                F.col("latest.ingested_at").alias("last_ingested_at"),
                F.col("latest.row_count").alias("last_row_count"))
        .orderBy("file_name")
    )
