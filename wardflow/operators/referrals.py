"""Doctors ranked by how patients pass from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch


def patient_passages(appointments: DataFrame) -> DataFrame:
    """(source, target, passages): how often a visit to one doctor is followed directly by one to another.

    Visits are the distinct completed (patient, date, doctor), in order of
    date, then doctor. Passages within a day and those from a day's last
    doctor to the next day's first are found apart, so no task orders more
    than a patient's doctors of one day, or one row per day.
    """
    visits = completed_visits(appointments)
    day = ["patient_id", "appointment_date"]
    within = visits.select(F.col("doctor_id").alias("source"), F.lead("doctor_id").over(
        Window.partitionBy(*day).orderBy("doctor_id")).alias("target"))
    days = visits.groupBy(*day).agg(F.min("doctor_id").alias("first"), F.max("doctor_id").alias("last"))
    between = days.select(F.col("last").alias("source"), F.lead("first").over(
        Window.partitionBy("patient_id").orderBy("appointment_date")).alias("target"))
    return within.unionByName(between).where(F.col("source") != F.col("target")).groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("passages"))


def completed_visits(appointments: DataFrame) -> DataFrame:
    """Distinct patient_id, appointment_date and doctor_id of completed appointments."""
    return appointments.where((F.col("status") == "Completed") & F.col("appointment_date").isNotNull()
                              & F.col("doctor_id").isNotNull()).select("patient_id", "appointment_date", "doctor_id").distinct()


def doctor_referral_ranking(appointments: DataFrame, damping: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """Every visited doctor's passages in and out, and a score that sums to 1 over all doctors.

    A doctor's score is the chance of being found there after following
    passages for long, starting anew at any doctor with chance ``1 - damping``
    at each step; from doctors without passages out, every step starts anew.
    Scores are iterated until none changes by more than its share
    ``precision``, each round being written and measured in one job.
    """
    scratch = Scratch(appointments.sparkSession, "referrals")
    visits = scratch.save(completed_visits(appointments), "visits")
    passages = scratch.save(patient_passages(visits.withColumn("status", F.lit("Completed"))), "passages")
    out = passages.groupBy(F.col("source").alias("doctor_id")).agg(F.sum("passages").alias("passed_out"))
    into = passages.groupBy(F.col("target").alias("doctor_id")).agg(F.sum("passages").alias("passed_in"))
    zero = F.lit(0).cast("long")
    doctors = scratch.save(visits.select("doctor_id").distinct().join(into, "doctor_id", "left").join(
        out, "doctor_id", "left").select("doctor_id", F.coalesce("passed_in", zero).alias("passed_in"),
                                         F.coalesce("passed_out", zero).alias("passed_out")), "doctors")
    count, stuck = doctors.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col("passed_out") == 0).cast("double")), F.lit(0.0))).first()
    if not count:
        return doctors.withColumn("score", F.lit(0.0))
    scores, stuck, change, rounds = doctors.withColumn("score", F.lit(1.0 / count)), stuck / count, 1.0, 0
    while change > precision:
        rounds += 1
        sent = passages.join(scores.select(F.col("doctor_id").alias("source"), (F.col("score") / F.nullif(
            "passed_out", zero)).alias("each")), "source").groupBy(F.col("target").alias("doctor_id")).agg(
            F.sum(F.col("each") * F.col("passages")).alias("received"))
        score = (1 - damping) / count + damping * (F.coalesce("received", F.lit(0.0)) + stuck / count)
        seen = Observation(f"round {rounds}")
        new = scores.withColumnRenamed("score", "former").join(sent, "doctor_id", "left").withColumn("score", score).observe(
            seen, F.sum(F.when(F.col("passed_out") == 0, F.col("score")).otherwise(0.0)).alias("stuck"),
            F.max(F.abs(F.col("score") - F.col("former")) / F.col("score")).alias("change"))
        scores = scratch.save(new.select(*doctors.columns, "score"), f"round-{rounds}")
        stuck, change = seen.get["stuck"], seen.get["change"]
    return scores
