"""Bills and the admissions they name, matched by when both first arrived.

Only first arrivals matter, and the earliest of several parts is the earliest
of all. So records may come late, twice or in any order, and each batch can be
summed up without looking at what came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVALS = "is_bill boolean, bill_id long, admission_id long, first_at timestamp_ntz, last_at timestamp_ntz"


def arriving(bills: DataFrame, admissions: DataFrame) -> DataFrame:
    """Delivered bills and admissions in one table or stream: is_bill, bill_id, admission_id, delivered_at."""
    return bills.select(F.lit(True).alias("is_bill"), "bill_id", "admission_id", "delivered_at").unionByName(
        admissions.select(F.lit(False).alias("is_bill"), F.lit(None).cast("long").alias("bill_id"), "admission_id",
                          "delivered_at"))


def arrivals(records: DataFrame) -> DataFrame:
    """First and last delivery of every bill and admission among the records."""
    return records.groupBy("is_bill", "bill_id", "admission_id").agg(
        F.min("delivered_at").alias("first_at"), F.max("delivered_at").alias("last_at"))


def bill_outcomes(seen: DataFrame, admissions: DataFrame, wait_days: int = 7) -> DataFrame:
    """What became of every bill that names an admission: bill_id, admission_id, billed_at, outcome, admission_at.

    ``seen`` holds the arrivals of any number of batches, ``admissions`` those
    on file from the start. The outcome is 'known' if the admission is on file,
    'matched' if it was delivered before the bill or within ``wait_days`` (of 24
    hours) after it, 'waiting' if that time isn't over by the latest delivery,
    and otherwise 'unmatched'. admission_at is when a matched bill's admission
    was first delivered. Bills without an admission are left out.
    """
    stays = seen.where(~F.col("is_bill")).select("admission_id", "first_at", F.lit(False).alias("on_file")).unionByName(
        admissions.select("admission_id", F.lit(None).cast("timestamp_ntz").alias("first_at"), F.lit(True).alias("on_file"))
    ).groupBy("admission_id").agg(F.min("first_at").alias("delivered"), F.max("on_file").alias("on_file"))
    bills = seen.where("is_bill AND admission_id IS NOT NULL").groupBy("bill_id", "admission_id").agg(
        F.min("first_at").alias("billed_at"))
    latest = seen.agg(F.max("last_at").alias("latest"))
    until = F.col("billed_at") + F.expr(f"INTERVAL '{int(wait_days) * 24}' HOUR")
    outcome = (F.when(F.col("on_file"), "known").when(F.col("delivered") <= until, "matched")
               .when(until > F.col("latest"), "waiting").otherwise("unmatched"))
    return bills.join(stays, "admission_id", "left").join(F.broadcast(latest)).withColumn("outcome", outcome).select(
        "bill_id", "admission_id", "billed_at", "outcome",
        F.when(F.col("outcome") == "matched", F.col("delivered")).alias("admission_at"))
