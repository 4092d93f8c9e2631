"""The daily warehouse load: ingest, validate, transform, load and publish.

Each stage reads the previous stage's tables from the warehouse and writes
its own, replacing earlier output, so any stage can be rerun on its own and
a rerun of the whole chain leaves the same warehouse as one clean run (the
two logs only gain rows). Stages return small lazy reports that read their
counts back from what was written.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
import traceback
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cleaning, erasure, marts, quality
from ..schema import INGESTION_METADATA, PIPELINE_AUDIT, SOURCES, SPECS
from ..sources.scratch import Scratch
from ..sources.tables import SourceTables, conform, unreadable_values, write_csv_table
from ..sources.warehouse import Warehouse
from .model import HospitalModel

QUARANTINE_SETS = [f"{s.name}_rejected" for s in SOURCES] + [
    f"{s.name}_orphan_{ref.column}" for s in SOURCES for ref in s.foreign_keys]

PROCESSED_SETS = ["patients", "doctors", "appointments", "admissions", "billing",
                  "admissions_billing", "daily_admissions", "daily_appointments"]

STAGING_TABLES = [("patients", "patients"), ("doctors", "doctors"), ("appointments", "appointments"),
                  ("admissions", "admissions"), ("billing", "billing")]
ANALYTICS_TABLES = [("dim_patients", "patients"), ("dim_doctors", "doctors"),
                    ("fact_appointments", "appointments"),
                    ("fact_admissions_billing", "admissions_billing"),
                    ("agg_daily_admissions", "daily_admissions"),
                    ("agg_daily_appointments", "daily_appointments")]


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------------------
# Control logs


def ensure_log(wh: Warehouse, name: str, seed: DataFrame | None) -> None:
    """Create a control log in the warehouse, starting from ``seed`` rows if given."""
    if wh.exists("raw", name):
        wh.register("raw", name)
        return
    spec = SPECS[name]
    rows = seed if seed is not None else wh.spark.createDataFrame([], spec.schema)
    wh.write(conform(rows, spec), "raw", name)


def append_log(wh: Warehouse, name: str, rows: list[tuple]) -> DataFrame:
    """Append rows (without id) to a control log; ids continue after the largest id.

    Runs that append at once get different ids.
    """
    spec = SPECS[name]
    last = wh.read("raw", name).agg(F.max("id")).first()[0] or 0
    ids = wh.claim_ids("raw", name, last, len(rows))
    data = [(i, *r) for i, r in zip(ids, rows)]
    frame = wh.spark.createDataFrame(data, spec.schema)
    wh.write(frame, "raw", name, mode="append")
    return wh.read("raw", name).where(F.col("id").isin(ids))


def create_warehouse(wh: Warehouse) -> None:
    """Create the namespaces and the typed, empty tables of the warehouse if absent.

    Idempotent: existing tables keep their rows. Loads replace the staging
    and analytics tables and append to the two logs.
    """
    staged = HospitalModel.from_frames(wh.spark, **{
        s.name: wh.spark.createDataFrame([], s.schema) for s in SOURCES})
    shapes = {
        "patients": staged.clean_patients, "doctors": staged.doctors,
        "appointments": staged.clean_appointments, "admissions": staged.clean_admissions,
        "billing": staged.clean_billing, "admissions_billing": staged.fact_admissions_billing,
        "daily_admissions": staged.daily_admissions, "daily_appointments": staged.daily_appointments,
    }
    for name in (PIPELINE_AUDIT.name, INGESTION_METADATA.name):
        ensure_log(wh, name, None)
    for namespace, tables in (("staging", STAGING_TABLES), ("analytics", ANALYTICS_TABLES)):
        for table, source in tables:
            if wh.exists(namespace, table):
                wh.register(namespace, table)
            else:
                wh.write(shapes[source], namespace, table)
    wh.spark.sql("CREATE DATABASE IF NOT EXISTS reporting")


def warehouse_columns(wh: Warehouse) -> DataFrame:
    """One row per column of the 13 warehouse tables: namespace, table_name, position, column_name, data_type, rows."""
    tables = [("raw", s.name) for s in (INGESTION_METADATA, PIPELINE_AUDIT)]
    tables += [("staging", t) for t, _ in STAGING_TABLES] + [("analytics", t) for t, _ in ANALYTICS_TABLES]
    columns = wh.spark.createDataFrame(
        [(ns, t, i, f.name, f.dataType.simpleString()) for ns, t in tables
         for i, f in enumerate(wh.spark.table(wh.table_name(ns, t)).schema, start=1)],
        "namespace string, table_name string, position int, column_name string, data_type string")
    return columns.join(wh.row_counts([(ns, t, (ns, t)) for ns, t in tables], ["namespace", "table_name", "rows"]),
                        ["namespace", "table_name"])


# ---------------------------------------------------------------------------
# Stages


def ingest(wh: Warehouse, sources: SourceTables, now: datetime | None = None) -> DataFrame:
    """Land the five extracts unchanged in ``raw`` and log one ingestion row per file.

    Values of CSV extracts that do not fit their column are NULL in ``raw``
    and kept with their text in ``quarantine.<table>_unreadable``.
    """
    ensure_log(wh, INGESTION_METADATA.name, _optional_table(sources, INGESTION_METADATA.name))
    wh.write_all([(lambda s=s: unreadable_values(wh.spark, sources.path(s.name), s), "quarantine", f"{s.name}_unreadable")
                  for s in SOURCES if sources.format_of(s.name) == "csv"])
    rows = wh.write_all([(lambda n=s.name: sources.table(n), "raw", s.name) for s in SOURCES])
    loaded_at = now or utc_now()
    entries = [(s.file_name, loaded_at, rows[s.name], "SUCCESS") for s in SOURCES]
    return append_log(wh, INGESTION_METADATA.name, entries).orderBy("id")


def ingest_csv(wh: Warehouse, sources: SourceTables) -> DataFrame:
    """Land CSV extracts and profile what was landed.

    One row per table and column: rows, NULLs, distinct values, and how many
    values could not be read.
    """
    ingest(wh, sources)
    unreadable = reduce(DataFrame.unionByName, [
        wh.read("quarantine", f"{s.name}_unreadable").groupBy("column_name").agg(F.count(F.lit(1)).alias("unreadable"))
        .withColumn("table_name", F.lit(s.name)) for s in SOURCES])
    profile = quality.column_profile({s.name: wh.read("raw", s.name) for s in SOURCES})
    return profile.join(unreadable, ["table_name", "column_name"], "left").fillna(0, ["unreadable"])


def validate(wh: Warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Write the nine quarantine sets (even when empty) and report their rows.

    Validation only reports: the raw tables are not changed and later stages
    run whatever is found.
    """
    jobs = [(lambda s=s: quality.rejected_rows(raw[s.name], s), "quarantine", f"{s.name}_rejected")
            for s in SOURCES]
    unknown = quality.stored_unknown_ids(raw)
    for spec in SOURCES:
        for ref in spec.foreign_keys:
            found = quality.orphans(raw[spec.name], ref.column, unknown[ref.column])
            jobs.append((found, "quarantine", f"{spec.name}_orphan_{ref.column}"))
    wh.write_all(jobs)
    return wh.row_counts([("quarantine", n, n) for n in QUARANTINE_SETS], ["dataset", "rows"])


def cleaned_children(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged appointments, admissions and billing. The ids of unknown patients are looked up and stored first."""
    unknown = quality.stored_unknown_ids(raw)["patient_id"]
    known = {n: cleaning.without_unknown_patients(raw[n], unknown) for n in ("appointments", "admissions", "billing")}
    return {"appointments": known["appointments"], "admissions": cleaning.with_length_of_stay(known["admissions"]),
            "billing": cleaning.billing_in_cents(known["billing"])}


def transform(wh: Warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Clean and join the raw tables into the eight processed data sets.

    The fact and the daily aggregates are built from the written cleaned
    tables, so each cleaned table is computed once.
    """
    wh.write_all([(cleaning.clean_patients(raw["patients"]), "processed", "patients"),
                  (raw["doctors"], "processed", "doctors"),
                  *[(rows, "processed", name) for name, rows in cleaned_children(raw).items()]])
    admissions = wh.read("processed", "admissions")
    appointments = wh.read("processed", "appointments")
    wh.write_all([
        (marts.fact_admissions_billing(admissions, wh.read("processed", "billing")),
         "processed", "admissions_billing"),
        (marts.daily_admissions(admissions), "processed", "daily_admissions"),
        (marts.daily_appointments(appointments), "processed", "daily_appointments"),
    ])
    return wh.row_counts([("processed", n, n) for n in PROCESSED_SETS], ["dataset", "rows"])


def _data_set_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows that each processed data set would have, without writing any: dataset, rows_before."""
    staged = cleaned_children(raw)
    patients = raw["patients"].select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    sets = {"patients": patients, "doctors": raw["doctors"], **staged,
            "admissions_billing": marts.fact_admissions_billing(staged["admissions"], staged["billing"]),
            "daily_admissions": marts.daily_admissions(staged["admissions"]),
            "daily_appointments": marts.daily_appointments(staged["appointments"])}
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows_before")).withColumn("dataset", F.lit(name)) for name, df in sets.items()])


def erase_inactive(wh: Warehouse, raw: dict[str, DataFrame], inactive_since: str = "2023-01-01",
                   now: datetime | None = None) -> DataFrame:
    """Write raw tables, data sets and quarantine sets without patients who have long been inactive.

    One row per data set: dataset, rows_before and rows. See
    ``inactive_patients`` for who goes. ``control.erasures`` gets a row with the
    time, the limit and the number of patients, without names or ids. Published
    tables follow with the next load. Versions written before still hold the
    patients, until they are removed from storage.
    """
    scratch = Scratch(wh.spark, "erasure")
    before = scratch.save(_data_set_rows(raw), "before")
    erased = scratch.save(erasure.inactive_patients(raw, inactive_since), "erased")
    number = erased.count()
    wh.write_all([(rows, "raw", name) for name, rows in erasure.without_patients(raw, erased).items()])
    scratch.drop("erased")
    left = raw_tables(wh)
    validate(wh, left)
    found = transform(wh, left)
    wh.write(wh.spark.createDataFrame(
        [(now or utc_now(), inactive_since, number)], "run_time timestamp_ntz, inactive_since string, patients long"),
        "control", "erasures", mode="append")
    return before.join(found, "dataset").select("dataset", "rows_before", "rows")


def load(wh: Warehouse, now: datetime | None = None,
         audit_seed: DataFrame | None = None) -> DataFrame:
    """Publish staging and analytics tables, then append the audit row.

    The audit row is written last: 'SUCCESS' / 'Pipeline completed' after all
    writes, or 'FAILED' with the error text, after which the error is raised.
    """
    ensure_log(wh, PIPELINE_AUDIT.name, audit_seed)
    try:
        wh.write_all([(lambda s=source: wh.read("processed", s), "staging", table)
                      for table, source in STAGING_TABLES]
                     + [(lambda s=source: wh.read("processed", s), "analytics", table)
                        for table, source in ANALYTICS_TABLES])
    except Exception as exc:
        message = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        append_log(wh, PIPELINE_AUDIT.name, [(now or utc_now(), "FAILED", message)])
        raise
    append_log(wh, PIPELINE_AUDIT.name, [(now or utc_now(), "SUCCESS", "Pipeline completed")])
    entries = [("staging", t, ("staging", t)) for t, _ in STAGING_TABLES] + [
        ("analytics", t, ("analytics", t)) for t, _ in ANALYTICS_TABLES]
    return wh.row_counts(entries, ["namespace", "table_name", "rows"])


REPORTING_VIEWS = marts.view_statements()


def publish(wh: Warehouse) -> DataFrame:
    """Create or replace the seven reporting views and report their row counts."""
    spark = wh.spark
    spark.sql("CREATE DATABASE IF NOT EXISTS reporting")
    for table, _ in ANALYTICS_TABLES:
        wh.register("analytics", table)
    wh.register("raw", PIPELINE_AUDIT.name)
    for view, body in REPORTING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW reporting.{view} AS {body}")
    frames = [spark.table(f"reporting.{v}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(v).alias("view_name"), F.col("rows").cast(T.LongType()))
              for v in REPORTING_VIEWS]
    return reduce(DataFrame.unionByName, frames)


def export_csv(wh: Warehouse) -> DataFrame:
    """Write each reporting view as a CSV folder with a header and report the lines read back.

    The views are written concurrently, in the format of ``write_csv_table``.
    """
    paths = {view: wh.new_version("exports", view) for view in REPORTING_VIEWS}

    def write(view: str) -> None:
        write_csv_table(wh.spark.table(f"reporting.{view}"), paths[view])

    with ThreadPoolExecutor(max_workers=len(REPORTING_VIEWS)) as pool:
        for done in [pool.submit(write, v) for v in REPORTING_VIEWS]:
            done.result()
    frames = []
    for view in REPORTING_VIEWS:
        back = (wh.spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .csv(paths[view]))
        frames.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(view).alias("view_name"), F.col("rows").cast(T.LongType())))
    return reduce(DataFrame.unionByName, frames)


def raw_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {s.name: conform(wh.read("raw", s.name), s) for s in SOURCES}


def _optional_table(sources: SourceTables, name: str) -> DataFrame | None:
    """A table that the folder may lack; a table that is there but cannot be read is an error."""
    return sources.table(name) if sources.exists(name) else None


# ---------------------------------------------------------------------------
# The daily run: stages in order, retried, resumable.

STAGE_NAMES = ["raw_ingest", "raw_validation", "clean_transform", "warehouse_load",
               "publish_reporting_views"]
PROGRESS = "refresh_progress"
PROGRESS_SCHEMA = T.StructType([
    T.StructField("run_key", T.StringType()), T.StructField("attempt", T.LongType()),
    T.StructField("stage", T.StringType()), T.StructField("stage_order", T.IntegerType()),
    T.StructField("status", T.StringType()), T.StructField("finished_at", T.TimestampNTZType()),
])


def _progress(wh: Warehouse, run_key: str) -> list[tuple[int, int]]:
    if not wh.exists("control", PROGRESS):
        return []
    rows = (wh.read("control", PROGRESS).where(F.col("run_key") == run_key)
            .select("attempt", "stage_order").collect())
    return [(r.attempt, r.stage_order) for r in rows]


def daily_refresh(wh: Warehouse, sources: SourceTables, run_key: str, retries: int = 2,
                  retry_delay_seconds: float = 120.0,
                  sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Run the five stages in order for one run key.

    A stage that fails is retried up to ``retries`` more times,
    ``retry_delay_seconds`` apart. Each finished stage is recorded, so a run
    started again with the same key resumes at its first unfinished stage;
    once all five stages of a run have finished, the next start with that
    key is a fresh run.
    """
    done = _progress(wh, run_key)
    last_attempt = max((a for a, _ in done), default=0)
    finished = {o for a, o in done if a == last_attempt}
    if last_attempt == 0 or len(finished) == len(STAGE_NAMES):
        attempt, finished = last_attempt + 1, set()
    else:
        attempt = last_attempt

    audit_seed = _optional_table(sources, PIPELINE_AUDIT.name)
    actions: list[Callable[[], object]] = [
        lambda: ingest(wh, sources),
        lambda: validate(wh, raw_tables(wh)),
        lambda: transform(wh, raw_tables(wh)),
        lambda: load(wh, audit_seed=audit_seed),
        lambda: publish(wh),
    ]
    for order, (name, action) in enumerate(zip(STAGE_NAMES, actions), start=1):
        if order in finished:
            continue
        for tries in range(retries + 1):
            try:
                action()
                break
            except Exception:
                if tries == retries:
                    raise
                sleep(retry_delay_seconds)
        mark = wh.spark.createDataFrame(
            [(run_key, attempt, name, order, "SUCCESS", utc_now())], PROGRESS_SCHEMA)
        wh.write(mark, "control", PROGRESS, mode="append", register=False)
    return (wh.read("control", PROGRESS)
            .where((F.col("run_key") == run_key) & (F.col("attempt") == attempt))
            .select("stage", "stage_order", "status").orderBy("stage_order"))


# ---------------------------------------------------------------------------
# Jobs over a source folder.


def _sources(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables(spark, folder)


def _source_frames(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    src = _sources(spark, folder)
    return {s.name: src.table(s.name) for s in SOURCES}


def new_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a warehouse in a new folder with the folder's two control logs; its tables and columns.

    The set-up runs once more over the stored logs, as it does before every
    release, and leaves them as they are.
    """
    wh = Warehouse(spark, Warehouse.for_session(spark).new_version("warehouses", "new"))
    create_warehouse(wh)
    sources = _sources(spark, folder)
    for spec in (INGESTION_METADATA, PIPELINE_AUDIT):
        wh.write(sources.table(spec.name), "raw", spec.name)
    create_warehouse(wh)
    return warehouse_columns(wh)


def raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the extracts as raw tables; returns the appended ingestion log rows."""
    return ingest(Warehouse.for_session(spark), _sources(spark, folder))


def raw_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine sets for the folder's raw tables; rows per set."""
    return validate(Warehouse.for_session(spark), _source_frames(spark, folder))


def clean_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eight processed data sets; rows per set."""
    return transform(Warehouse.for_session(spark), _source_frames(spark, folder))


def inactive_patient_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase patients not seen since 2023 from raw tables, data sets and quarantine; rows before and after."""
    return erase_inactive(Warehouse.for_session(spark), _source_frames(spark, folder))


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the folder's tables and publish staging and analytics; rows per table."""
    wh = Warehouse.for_session(spark)
    transform(wh, _source_frames(spark, folder))
    return load(wh, audit_seed=_optional_table(_sources(spark, folder), PIPELINE_AUDIT.name))


def publish_reporting_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's tables and register the seven reporting views; rows per view."""
    wh = Warehouse.for_session(spark)
    transform(wh, _source_frames(spark, folder))
    load(wh, audit_seed=_optional_table(_sources(spark, folder), PIPELINE_AUDIT.name))
    return publish(wh)


def export_reporting_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load, publish and export every reporting view as CSV; data lines per view."""
    wh = Warehouse.for_session(spark)
    transform(wh, _source_frames(spark, folder))
    load(wh, audit_seed=_optional_table(_sources(spark, folder), PIPELINE_AUDIT.name))
    publish(wh)
    return export_csv(wh)


def daily_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily end-to-end run over the folder's extracts; one row per stage.

    A run that stopped is taken up where it stopped, on whatever day.
    """
    from ..config import folder_token
    return daily_refresh(Warehouse.for_session(spark), _sources(spark, folder),
                         run_key=folder_token(folder))


# ---------------------------------------------------------------------------
# The stage reports stated in SQL over the source tables.

def _stage_sql() -> dict[str, str]:
    from .quality import _REQUIRED_MISSING, _rejected_sql
    from .staging import STAGED_CTES

    orphan_parts = []
    for s in SOURCES:
        for ref in s.foreign_keys:
            orphan_parts.append(
                f"SELECT '{s.name}_orphan_{ref.column}' AS dataset, "
                f"(SELECT count(*) FROM {s.name} c WHERE {ref.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {ref.parent} p WHERE p.{ref.parent_key} = c.{ref.column})) AS rows")
    validation = " UNION ALL ".join(
        [f"SELECT '{s.name}_rejected' AS dataset, (SELECT count(*) FROM "
         f"({_rejected_sql(s.name, s.key, _REQUIRED_MISSING[s.name])})) AS rows" for s in SOURCES]
        + orphan_parts)
    processed = {
        "patients": "clean_patients", "doctors": "doctors", "appointments": "clean_appointments",
        "admissions": "clean_admissions", "billing": "clean_billing", "admissions_billing": "fact",
        "daily_admissions": "(SELECT DISTINCT admission_date, department FROM clean_admissions)",
        "daily_appointments": "(SELECT DISTINCT appointment_date, status FROM clean_appointments)",
    }
    transform = STAGED_CTES + " UNION ALL ".join(
        f"SELECT '{name}' AS dataset, (SELECT count(*) FROM {src}) AS rows"
        for name, src in processed.items())
    load = STAGED_CTES + " UNION ALL ".join(
        [f"SELECT 'staging' AS namespace, '{t}' AS table_name, (SELECT count(*) FROM {processed[s]}) AS rows"
         for t, s in STAGING_TABLES]
        + [f"SELECT 'analytics', '{t}', (SELECT count(*) FROM {processed[s]})" for t, s in ANALYTICS_TABLES])
    views = {
        "vw_patient_overview": "patient_overview", "vw_appointments": "appointments_with_doctor",
        "vw_admissions": "admissions_view", "vw_billing": "billing_view",
        "vw_daily_admissions": processed["daily_admissions"],
        "vw_daily_appointments": processed["daily_appointments"],
    }
    publish = STAGED_CTES + " UNION ALL ".join(
        [f"SELECT '{v}' AS view_name, (SELECT count(*) FROM {src}) AS rows" for v, src in views.items()]
        + ["SELECT 'vw_pipeline_last_run', CAST(1 AS BIGINT)"])
    return {"validation": validation, "transform": transform, "load": load, "publish": publish}


_SQL = _stage_sql()
RAW_VALIDATION_SQL = _SQL["validation"]
CLEAN_TRANSFORM_SQL = _SQL["transform"]
WAREHOUSE_LOAD_SQL = _SQL["load"]
PUBLISH_REPORTING_VIEWS_SQL = _SQL["publish"]
