"""Facts with the details that were valid on their date.

A fact needs the latest version of its key that is not newer than the fact.
Only the distinct days on which a key has facts or versions are put in order,
so the ordered window sees at most one or two rows per key and calendar day,
however many facts a key has. The facts then join by key and day, which
spreads a busy key over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import staged_age
from ..schema import PATIENTS


def dated_patients(patients: DataFrame) -> DataFrame:
    """One version per patient and registration date, with the age as staged.

    Of several versions with one date, the one that sorts first by the other
    columns counts (NULLs last), as it does for the staged patients.
    """
    others = [F.asc_nulls_last(c) for c in PATIENTS.columns if c not in ("patient_id", "registration_date")]
    first = Window.partitionBy("patient_id", "registration_date").orderBy(*others)
    return (patients.where(F.col("patient_id").isNotNull() & F.col("registration_date").isNotNull())
            .withColumn("place", F.row_number().over(first)).where("place = 1").drop("place")
            .withColumn("age", staged_age("age")))


def with_version_as_of(facts: DataFrame, on: str, versions: DataFrame, key: str, since: str) -> DataFrame:
    """Add ``version``, the row of ``versions`` valid for each fact on its date ``on``.

    That is the one of the fact's ``key`` with the latest ``since`` on or
    before the date, as a struct without the key. It is NULL where there is
    none, or where the fact has no key or date. ``versions`` has at most one
    row per key and ``since``. Facts are neither lost nor repeated.
    """
    version = F.struct(*[c for c in versions.columns if c != key])
    dated = versions.select(key, F.col(since).alias("day"), version.alias("version"))
    asked = facts.select(key, F.col(on).alias("day")).where(F.col(key).isNotNull() & F.col("day").isNotNull()).distinct()
    line = Window.partitionBy(key).orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    valid = dated.withColumn("asked", F.lit(0)).unionByName(
        asked.withColumn("asked", F.lit(1)), allowMissingColumns=True).withColumn(
        "version", F.last("version", ignorenulls=True).over(line)).where("asked = 1")
    return facts.join(valid.select(key, F.col("day").alias(on), "version"), [key, on], "left").select(*facts.columns, "version")


def billing_patient_as_of(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Fact rows with the patient's age, city and insurance as registered by the day of admission."""
    details = dated_patients(patients).select("patient_id", "registration_date", "age", "city", "insurance_type")
    return with_version_as_of(fact, "admission_date", details, "patient_id", "registration_date").select(
        "admission_id", "bill_id", "department", "admission_date", "total_bill",
        F.col("version.registration_date").alias("registered_on"), "version.age", "version.city", "version.insurance_type")
