"""Structured Streaming jobs: landing extracts and keeping reports current.

Sources are read as file streams with their declared schema. Progress and
aggregation state live in checkpoint folders under the configured checkpoint
directory (the same in every session), keyed by the source folder and the
warehouse, so stopping and restarting a job neither loses nor repeats input:

* landing appends to a Parquet file sink, whose commit log makes each
  micro-batch land exactly once;
* running aggregates keep their state in the state store and rewrite their
  result table from ``foreachBatch`` in complete mode, which is idempotent
  when a batch is replayed after a failure.

``run`` drives a query with the available-now trigger: it processes every
file present at start, in as many micro-batches as the source limits allow,
then stops. A scheduler may instead start the same query with a
processing-time trigger to run continuously.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..config import folder_token, stable_checkpoint_root
from ..operators import bill_matching, care, cleaning, deliveries
from ..schema import ADMISSIONS, BILLING, PATIENTS, SOURCES, SPECS
from ..sources.tables import SourceTables, delivery_schema, table_path
from ..sources.warehouse import Warehouse


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """A source table as a stream of arriving rows, typed by its spec or the given schema.

    The table may be one Parquet file or a folder of files; new files
    dropped into the folder are picked up by later micro-batches.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema or SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A single file: stream it through an exact glob rooted at its folder.
        base, leaf = os.path.split(path)
        pattern = os.path.join(base, leaf[:-1] + "[" + leaf[-1] + "]")
        return reader.option("basePath", base).parquet(pattern)
    return reader.parquet(path)


def stream_token(wh: Warehouse, folder: str) -> str:
    """Key of one (warehouse, source folder) pair: its sinks and checkpoints belong together."""
    return folder_token(wh.root, folder)


def state_dir(spark: SparkSession, token: str, job: str) -> str:
    return os.path.join(stable_checkpoint_root(spark), "wardflow-streams", token, job)


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_sink(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def land_raw_stream(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Append each source table's arriving rows to its raw table, exactly once.

    Each source folder's stream has a version of the raw table to itself,
    which becomes the current one when the run ends. Returns rows landed per
    table, read back through the sinks' commit logs.
    """
    token = stream_token(wh, folder)
    queries = []
    sinks = {spec.name: wh.stream_version("raw", spec.name, token) for spec in SOURCES}
    for spec in SOURCES:
        sink = sinks[spec.name]
        q = (stream_table(spark, folder, spec.name).writeStream.format("parquet")
             .option("checkpointLocation", state_dir(spark, token, f"raw_{spec.name}"))
             .trigger(availableNow=True).queryName(f"land_{spec.name}_{token}").start(sink))
        queries.append(q)
    for q in queries:
        run(q)
    for name, sink in sinks.items():
        wh.complete("raw", name, sink)
    return wh.row_counts([("raw", s.name, s.name) for s in SOURCES], ["table_name", "rows"])


def stream_daily_appointments(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Appointments per day and status, kept current as booking records arrive.

    Late and back-dated bookings simply update their day's count: the state
    holds one counter per (date, status), so no watermark is needed to
    bound it and no record is dropped for arriving late.
    """
    token = stream_token(wh, folder)
    sink = wh.path("streams", os.path.join(token, "daily_appointments"))
    patients = SourceTables(spark, folder).patients
    staged = cleaning.clean_appointments(stream_table(spark, folder, "appointments"), patients)
    counts = staged.groupBy("appointment_date", "status").agg(
        F.count(F.lit(1)).alias("appointment_count"))
    q = (counts.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(sink))
         .option("checkpointLocation", state_dir(spark, token, "daily_appointments"))
         .trigger(availableNow=True).start())
    run(q)
    return spark.read.parquet(sink).orderBy(F.asc_nulls_first("appointment_date"),
                                            F.asc_nulls_first("status"))


def stream_billing_by_department(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Running patient-owed totals per admitting department as bills arrive.

    Each bill is staged as in batch (known patient, exact cents) and joined
    to the static staged admissions, counting once per matching admission
    row, exactly like the billed fact rows.
    """
    token = stream_token(wh, folder)
    sink = wh.path("streams", os.path.join(token, "billing_by_department"))
    raw = SourceTables(spark, folder)
    admissions = cleaning.clean_admissions(raw.admissions, raw.patients).select(
        "admission_id", "department")
    bills = cleaning.clean_billing(stream_table(spark, folder, "billing"), raw.patients)
    totals = (bills.join(admissions, "admission_id").where(F.col("department").isNotNull())
              .groupBy("department").agg(F.sum("total_bill").alias("total_bill")))
    q = (totals.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(sink))
         .option("checkpointLocation", state_dir(spark, token, "billing_by_department"))
         .trigger(availableNow=True).start())
    run(q)
    return spark.read.parquet(sink).select(
        "department", F.coalesce("total_bill", F.lit(0)).cast("decimal(20,2)").alias("total_bill")
    ).orderBy("department")


def stream_ward_census(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Patients now in hospital per department, kept current as admissions, discharges and corrections arrive.

    The state holds the current version of every admission, so a record that
    comes late, twice or out of order changes nothing it should not. Each
    micro-batch counts the open stays among all current versions anew: a
    discharge needs no entry to take back, at the price of one pass over the
    state per batch.
    """
    token = stream_token(wh, folder)
    sink = wh.path("streams", os.path.join(token, "ward_census"))
    known = SourceTables(spark, folder).patients.select("patient_id").unionByName(
        spark.read.schema(delivery_schema(PATIENTS)).parquet(table_path(folder, "patients_deliveries")).select("patient_id"))
    first = stream_table(spark, folder, "admissions").withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
    later = stream_table(spark, folder, "admissions_deliveries", schema=delivery_schema(ADMISSIONS))

    def write(versions: DataFrame, _batch_id: int) -> None:
        care.ward_census(versions, known).coalesce(1).write.mode("overwrite").parquet(sink)

    q = (deliveries.current_versions(first.unionByName(later), ADMISSIONS)
         .writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", state_dir(spark, token, "ward_census"))
         .trigger(availableNow=True).start())
    run(q)
    return spark.read.parquet(sink).orderBy(F.asc_nulls_first("department"))


def match_bills_stream(spark: SparkSession, folder: str, wh: Warehouse, wait_days: int = 7,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Match bills with their admissions while both arrive; see ``bill_outcomes`` for the result.

    A micro-batch writes only its own first arrivals, under its number, so one
    that is replayed after a failure replaces itself. They are all the state
    there is: waiting bills survive a restart, and no record comes too late to
    count. Bills found unmatched are also added to the warehouse table
    ``control.unmatched_bills_<key>``, each once.
    """
    token = stream_token(wh, folder)
    log = wh.path("streams", os.path.join(token, "bill_arrivals"))
    records = bill_matching.arriving(*[
        stream_table(spark, folder, f"{s.name}_deliveries", max_files_per_trigger, delivery_schema(s))
        for s in (BILLING, ADMISSIONS)])

    def write(batch: DataFrame, batch_id: int) -> None:
        bill_matching.arrivals(batch).write.mode("overwrite").parquet(os.path.join(log, f"batch={batch_id}"))

    run(records.writeStream.foreachBatch(write).option("checkpointLocation", state_dir(spark, token, "bill_arrivals"))
        .trigger(availableNow=True).start())
    found = bill_matching.bill_outcomes(
        spark.read.schema(bill_matching.ARRIVALS).parquet(log), SourceTables(spark, folder).admissions, wait_days)
    reports = f"unmatched_bills_{token}"
    unmatched = found.where("outcome = 'unmatched'").select("bill_id", "admission_id", "billed_at")
    if wh.exists("control", reports):
        unmatched = unmatched.join(wh.read("control", reports), ["bill_id", "admission_id"], "left_anti")
    wh.write(unmatched, "control", reports, mode="append")
    return found


# Jobs over a source folder.


def raw_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's extracts as streams into raw tables; rows landed per table."""
    return land_raw_stream(spark, folder, Warehouse.for_session(spark))


def appointments_stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming appointments per day and status; equals the batch daily counts."""
    return stream_daily_appointments(spark, folder, Warehouse.for_session(spark))


def billing_stream_department_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming billed totals per department; equals the batch flagship report."""
    return stream_billing_by_department(spark, folder, Warehouse.for_session(spark))


def live_ward_census(spark: SparkSession, folder: str) -> DataFrame:
    """Patients now in hospital per department, from admissions and their deliveries as a stream."""
    return stream_ward_census(spark, folder, Warehouse.for_session(spark))


def stream_bill_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered bills with what became of the admission they name, both read as streams."""
    return match_bills_stream(spark, folder, Warehouse.for_session(spark))


# The landing report stated in SQL over the source tables.
RAW_STREAM_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, (SELECT count(*) FROM {s.name}) AS rows" for s in SOURCES)

# First arrivals of bills and admissions compared, over the deliveries as tables.
STREAM_BILL_MATCHING_SQL = """
WITH stays AS (SELECT admission_id, min(delivered_at) AS delivered FROM admissions_deliveries GROUP BY admission_id),
bills AS (
    SELECT bill_id, admission_id, min(delivered_at) AS billed_at FROM billing_deliveries
    WHERE admission_id IS NOT NULL GROUP BY bill_id, admission_id
),
judged AS (
    SELECT b.*, s.delivered, CASE
        WHEN b.admission_id IN (SELECT admission_id FROM admissions) THEN 'known'
        WHEN s.delivered <= b.billed_at + INTERVAL 7 DAY THEN 'matched'
        WHEN b.billed_at + INTERVAL 7 DAY > greatest((SELECT max(delivered_at) FROM billing_deliveries),
                                                     (SELECT max(delivered_at) FROM admissions_deliveries)) THEN 'waiting'
        ELSE 'unmatched' END AS outcome
    FROM bills b LEFT JOIN stays s ON s.admission_id = b.admission_id
)
SELECT bill_id, admission_id, billed_at, outcome, CASE WHEN outcome = 'matched' THEN delivered END AS admission_at FROM judged
"""
