"""Jobs over the deliveries that follow the source tables, and the release of stays for research."""

from __future__ import annotations

import uuid

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import folder_token
from ..operators import deliveries, drift, release, waiting
from ..schema import SOURCES, ForeignKey, TableSpec
from ..sources.scratch import Scratch
from ..sources.tables import SourceTables, delivery_schema, table_path
from ..sources.warehouse import Warehouse
from .model import HospitalModel
from .refresh import HospitalState


def _delivered(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The deliveries of each source table, from ``<table>_deliveries``."""
    return {s.name: spark.read.schema(delivery_schema(s)).parquet(
        table_path(folder, f"{s.name}_deliveries")) for s in SOURCES}


def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected and orphan rows per delivery day, kept in a log where a day's counts replace its earlier ones."""
    sources = SourceTables(spark, folder)
    found = deliveries.quarantine_trend({s.name: sources.table(s.name) for s in SOURCES}, _delivered(spark, folder))
    wh = Warehouse.for_session(spark)
    log = f"quarantine_trend_{folder_token(folder)}"
    wh.replace_partitions(found, "control", log, "run_date")
    return wh.read("control", log).select(*found.columns).orderBy("run_date", "dataset")


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose values on a delivery day differ from those of the days before.

    The days' counts of values stay in the warehouse. A later run reads only what
    was delivered since the last day it knows, that day included.
    """
    wh = Warehouse.for_session(spark)
    log = f"delivery_values_{folder_token(folder)}"
    sent = _delivered(spark, folder)
    if wh.exists("control", log):
        last = wh.read("control", log).agg(F.max("run_date").cast("string")).first()[0]
        if last:
            sent = {name: rows.where(F.col("delivered_at") >= F.lit(last).cast("timestamp_ntz")) for name, rows in sent.items()}
    values = reduce(DataFrame.unionByName, [drift.daily_values(sent[s.name], s) for s in SOURCES])
    wh.replace_partitions(values, "control", log, "run_date")
    return drift.delivery_drift(wh.read("control", log)).orderBy("run_date", "table_name", "column_name")


def quarantine_release(spark: SparkSession, folder: str, start: str = "2025-01-01") -> DataFrame:
    """What became of every row that came before its patient or doctor, as later deliveries brought them.

    ``start`` is the day of the source tables. Rows that still wait stay in
    ``quarantine.<table>_waiting_<column>`` with all their columns; each run
    replaces these sets, so settled rows leave them.
    """
    sources, sent, wh = SourceTables(spark, folder), _delivered(spark, folder), Warehouse.for_session(spark)
    scratch = Scratch(spark, "quarantine")
    found, still = [], []
    for s in SOURCES:
        if not s.foreign_keys:
            continue
        rows = waiting.daily_rows(sources.table(s.name), sent[s.name], s, start)
        for ref in s.foreign_keys:
            name = f"{s.name}_waiting_{ref.column}"
            kept = scratch.save(waiting.quarantined_rows(
                rows, sent[s.name], s, ref, sources.table(ref.parent), sent[ref.parent], start), name)
            still.append((kept.where("outcome = 'waiting'").drop("outcome", "settled_on"), "quarantine", name))
            found.append(kept.select(
                F.lit(s.name).alias("child_table"), F.lit(ref.column).alias("fk_column"), F.col(s.key).alias("record_id"),
                F.col(ref.column).alias("missing_id"), *waiting.STATE).distinct())
    wh.write_all(still)
    return reduce(DataFrame.unionByName, found)


def incremental_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the processed data sets up to date with all deliveries; rows, added and removed rows per set.

    The state lies in a folder of its own in the warehouse, ready for the next delivery.
    """
    sources = SourceTables(spark, folder)
    state = HospitalState(spark, f"{Warehouse.for_session(spark).root}/refresh/{folder_token(folder)}-{uuid.uuid4().hex[:8]}")
    state.start({s.name: sources.table(s.name) for s in SOURCES}, 0)
    return state.apply(_delivered(spark, folder), 1)


def deidentified_stay_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Inpatient stays for research, without names, ids and dates and without patients who stand out."""
    m = HospitalModel(spark, folder)
    return release.deidentified_stays(m.all_admissions, m.patient_overview)


# Each day of a table's deliveries against all days before, stated in SQL over the deliveries.
DELIVERY_DRIFT_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT CAST(delivered_at AS DATE) AS run_date, '{s.name}' AS table_name, '{f.name}' AS column_name, "
    + (f"CASE WHEN {f.name} IS NOT NULL THEN 0.0 END AS number, NULL AS text" if f.name.endswith("_id") or f.name.endswith("_date")
       else f"NULL AS number, {f.name} AS text" if f.dataType.typeName() == "string"
       else f"CASE WHEN NOT isnan(CAST({f.name} AS DOUBLE)) THEN CAST({f.name} AS DOUBLE) END AS number, NULL AS text")
    + f" FROM {s.name}_deliveries" for s in SOURCES for f in s.schema.fields if f.name != s.key) + """),
ranked AS (
    SELECT run_date, table_name, column_name,
           dense_rank() OVER (PARTITION BY table_name, column_name ORDER BY number NULLS LAST, text NULLS LAST) AS place
    FROM cells
),
compared AS (
    SELECT d.run_date, r.table_name, r.column_name, r.place, count(*) FILTER (r.run_date = d.run_date) AS own,
           count(*) FILTER (r.run_date < d.run_date) AS past
    FROM (SELECT DISTINCT table_name, run_date FROM cells) d
    JOIN ranked r ON r.table_name = d.table_name AND r.run_date <= d.run_date GROUP BY ALL
),
shares AS (
    SELECT *, sum(own) OVER upto AS own_upto, sum(past) OVER upto AS past_upto, sum(own) OVER whole AS n, sum(past) OVER whole AS m
    FROM compared WINDOW whole AS (PARTITION BY run_date, table_name, column_name),
                         upto AS (PARTITION BY run_date, table_name, column_name ORDER BY place)
)
SELECT run_date, table_name, column_name, CAST(n AS BIGINT) AS rows, max(abs(own_upto / n - past_upto / m)) AS distance,
       max(abs(own_upto / n - past_upto / m)) > 1.63 * sqrt((n + m) / (n * m)) AS drifted
FROM shares WHERE m > 0 GROUP BY run_date, table_name, column_name, n, m
"""


def _quarantine_sql(s: TableSpec, ref: ForeignKey) -> str:
    others = ", ".join(f"{c} ASC NULLS LAST" for c in s.columns if c != s.key)
    return f"""
SELECT '{s.name}' AS child_table, '{ref.column}' AS fk_column, record_id, missing_id, quarantined_on,
       CASE WHEN replaced_on <= coalesce(parent_on, replaced_on) THEN 'replaced'
            WHEN parent_on IS NOT NULL THEN 'released' ELSE 'waiting' END AS outcome,
       least(replaced_on, parent_on) AS settled_on
FROM (
    SELECT c.record_id, c.missing_id, c.quarantined_on, min(p.day) AS parent_on,
           min(d.day) FILTER (d.day > c.quarantined_on) AS replaced_on
    FROM (
        SELECT {s.key} AS record_id, {ref.column} AS missing_id, DATE '2025-01-01' AS quarantined_on FROM {s.name}
        UNION
        SELECT {s.key}, {ref.column}, CAST(delivered_at AS DATE) FROM (
            SELECT * FROM {s.name}_deliveries QUALIFY row_number() OVER (
                PARTITION BY {s.key}, CAST(delivered_at AS DATE) ORDER BY delivered_at DESC, {others}) = 1)
    ) c
    LEFT JOIN (SELECT {ref.parent_key} AS id, DATE '2025-01-01' AS day FROM {ref.parent}
               UNION SELECT {ref.parent_key}, CAST(delivered_at AS DATE) FROM {ref.parent}_deliveries) p ON p.id = c.missing_id
    LEFT JOIN (SELECT DISTINCT {s.key} AS id, CAST(delivered_at AS DATE) AS day FROM {s.name}_deliveries) d ON d.id = c.record_id
    WHERE c.missing_id IS NOT NULL GROUP BY ALL
) WHERE parent_on IS NULL OR parent_on > quarantined_on"""


# Rows whose parent came later or never, stated in SQL over the source tables and deliveries.
QUARANTINE_RELEASE_SQL = " UNION ALL ".join(_quarantine_sql(s, ref) for s in SOURCES for ref in s.foreign_keys)
