"""Staging: turn raw extracts into the cleaned tables the warehouse publishes.

All operators are DataFrame -> DataFrame and never collect keys to the
driver: membership tests are semi joins, which Spark plans as a broadcast
hash join when the runtime size of the key side is under the broadcast
threshold and as a (skew-splittable) sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import staged_age, to_cents
from ..schema import MONEY_COLUMNS, PATIENTS


def first_row_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per non-NULL key: the row that sorts first by ``order_by`` (NULLs last).

    Written as ``row_number() == 1`` over the key, which Spark plans with a
    partial window group limit before the shuffle: each input partition
    keeps only its best row per key, so a key repeated on millions of rows
    ships one row per partition, like a map-side partial aggregate.
    Strings compare by code point (UTF-8 byte order).
    """
    w = Window.partitionBy(key).orderBy(*[F.asc_nulls_last(c) for c in order_by])
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def clean_patients(patients: DataFrame) -> DataFrame:
    """One row per patient id with the staged integer age (missing ages are 0)."""
    order = [c for c in PATIENTS.columns if c != "patient_id"]
    return first_row_per_key(patients, "patient_id", order).withColumn("age", staged_age("age"))


def known_patient_ids(patients: DataFrame) -> DataFrame:
    """The patient ids of the patients table (NULL ids never match).

    Repeated ids need no deduplication: a semi join only tests membership,
    and Spark drops an explicit ``distinct`` there by itself.
    """
    return patients.select("patient_id").where(F.col("patient_id").isNotNull())


def keep_known_patients(child: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows of ``child`` whose patient_id belongs to a known patient; rows are not changed."""
    return child.join(known_patient_ids(patients), "patient_id", "left_semi").select(*child.columns)


def without_unknown_patients(child: DataFrame, unknown: DataFrame) -> DataFrame:
    """Like ``keep_known_patients``, but given the patient ids that are in no patients row.

    Those are few as a rule, so Spark can broadcast them and need not shuffle ``child``.
    """
    return child.where(F.col("patient_id").isNotNull()).join(unknown, "patient_id", "left_anti").select(*child.columns)


def clean_appointments(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    return keep_known_patients(appointments, patients)


def with_length_of_stay(admissions: DataFrame) -> DataFrame:
    """Adds discharge minus admission in days (same day 0, negatives kept)."""
    return admissions.withColumn(
        "length_of_stay_days", F.datediff("discharge_date", "admission_date")
    )


def clean_admissions(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    return with_length_of_stay(keep_known_patients(admissions, patients))


def billing_in_cents(billing: DataFrame) -> DataFrame:
    """The three amounts as exact cents (DECIMAL(10,2))."""
    return billing.select(
        *[to_cents(c).alias(c) if c in MONEY_COLUMNS else F.col(c) for c in billing.columns]
    )


def clean_billing(billing: DataFrame, patients: DataFrame) -> DataFrame:
    return billing_in_cents(keep_known_patients(billing, patients))


def patient_history(patients: DataFrame) -> DataFrame:
    """A slowly changing patient dimension: one row per distinct registration version.

    Re-registrations repeat a patient id with a later registration date and
    possibly another age, city or insurance. Each distinct version is valid
    from its registration date until the patient's next later registration
    date (``valid_to`` exclusive, NULL while current). Versions with the same
    date share their validity; versions without a date are listed with NULL
    validity and are never current. Exact repeats collapse first.

    The ordered window runs over one row per (patient, registration date), so
    a patient sent millions of times still contributes at most one row per
    calendar day to it.
    """
    versions = patients.where(F.col("patient_id").isNotNull()).distinct()
    dated = versions.where(F.col("registration_date").isNotNull())
    days = dated.select("patient_id", "registration_date").distinct()
    w = Window.partitionBy("patient_id").orderBy("registration_date")
    spans = days.select(
        "patient_id", "registration_date",
        F.lead("registration_date").over(w).alias("valid_to"),
        F.row_number().over(w).alias("version"),
    )
    history = dated.join(spans, ["patient_id", "registration_date"]).select(
        *patients.columns, F.col("registration_date").alias("valid_from"), "valid_to",
        F.col("version").cast("int").alias("version"),
        F.col("valid_to").isNull().alias("is_current"))
    undated = versions.where(F.col("registration_date").isNull()).select(
        *patients.columns, F.lit(None).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(None).cast("int").alias("version"),
        F.lit(False).alias("is_current"))
    return history.unionByName(undated)
