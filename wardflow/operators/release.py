"""Data released outside the hospital, without what would single out a patient."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

TRAITS = ["age_group", "gender", "insurance_type"]


def deidentified_stays(admissions: DataFrame, patient_overview: DataFrame, secret: str | None = None,
                       least: int = 10) -> DataFrame:
    """Stays of patients who share age group, gender and insurance with enough others.

    A patient is released if at least ``least`` patients with a stay,
    themselves included, have the same three values (NULLs equal). Names, ids and dates
    are left out: ``patient_key`` is a hash of the id with ``secret``, and
    times count from the patient's first stay. Without a secret a random one is
    used and forgotten, so that keys of two releases cannot be linked.

    Repeated stays count once. Patients are summed up before they are compared,
    and the released ones are stored, so a patient with very many stays can be
    split in the last join.
    """
    secret = secret or secrets.token_hex(32)
    stays = admissions.select(
        "admission_id", "patient_id", "department", "admission_date", "discharge_date", "length_of_stay_days").distinct()
    people = admissions.groupBy("patient_id").agg(F.min("admission_date").alias("first_date")).join(
        patient_overview.select("patient_id", *TRAITS), "patient_id")
    people = Scratch(admissions.sparkSession, "release").save(people, "people")
    common = people.groupBy(*[F.col(t).alias(f"common_{t}") for t in TRAITS]).agg(
        F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= least)
    same = [F.col(t).eqNullSafe(F.col(f"common_{t}")) for t in TRAITS]
    released = people.join(common, same, "left_semi")
    inner = F.sha2(F.concat(F.lit(secret), F.col("patient_id").cast("string")).cast("binary"), 256)
    key = F.sha2(F.concat(F.lit(secret), inner).cast("binary"), 256)
    return stays.join(released, "patient_id").select(
        key.alias("patient_key"), *TRAITS, "department",
        F.datediff("admission_date", "first_date").alias("days_since_first_stay"), "length_of_stay_days")
