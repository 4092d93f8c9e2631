"""Inpatient-care analytics: anomalies, overlaps, readmissions, census, episodes.

Per-patient time logic is expressed so that no single patient's history
has to be sorted or paired inside one task:

* interval overlaps and look-backs are bucketed equi-joins on (patient,
  day), (patient, week) or (patient, month) instead of per-patient self
  joins, so the join emits only candidate pairs that share a bucket;
* sequential scans (episodes, interval unions) first collapse stays to one
  row per (patient, day), so a window per patient sees at most one row per
  calendar day, however many stays the patient has;
* census counts are difference arrays: +1/-1 events aggregated per
  (department, day) and summed in day order over that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import quality
from .cleaning import keep_known_patients

STAY_COLUMNS = ["admission_id", "patient_id", "department", "admission_date", "discharge_date"]


def stay_anomalies(admissions: DataFrame) -> DataFrame:
    """Raw admissions with a missing start, an open stay, a negative or a year-long stay."""
    days = F.datediff("discharge_date", "admission_date")
    issue = (
        F.when(F.col("admission_date").isNull(), "missing_admission_date")
        .when(F.col("discharge_date").isNull(), "open_stay")
        .when(F.col("discharge_date") < F.col("admission_date"), "negative_stay")
        .when(days > 365, "long_stay")
    )
    return admissions.select(
        "admission_id", "patient_id", "admission_date", "discharge_date",
        days.alias("stay_days"), issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def bill_patient_mismatch(clean_billing: DataFrame, clean_admissions: DataFrame) -> DataFrame:
    """Bills of a known admission whose patient is not that admission's patient.

    A semi join keeps bills whose admission exists; an anti join on
    (admission_id, patient_id) then drops bills matching any admission row.
    """
    admitted = clean_admissions.select("admission_id").where(F.col("admission_id").isNotNull())
    pairs = clean_admissions.select("admission_id", "patient_id")
    return (
        clean_billing.select("bill_id", "admission_id", "patient_id", "total_bill")
        .join(admitted, "admission_id", "left_semi")
        .join(pairs, ["admission_id", "patient_id"], "left_anti")
        .select("bill_id", "admission_id", "patient_id", "total_bill")
    )


def conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of keys sent with two or more different contents.

    ``copies`` counts identical raw rows; ``versions`` counts the distinct
    rows of the key. Keys are counted first and only rows of keys sent more
    than once are compared whole; exact repeats then collapse in the
    map-side partial aggregation.
    """
    cols = df.columns
    keyed = df.where(F.col(key).isNotNull())
    candidates = quality.rows_with_keys(keyed, quality.repeated_keys(keyed, key), key)
    versions = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
    return versions.join(per_key, key).select(*cols, "versions", F.col("copies").cast("bigint").alias("copies"))


def _month_index(c: F.Column) -> F.Column:
    return (F.year(c) * 12 + F.month(c) - 1).cast(T.IntegerType())


# Stays up to this many days are bucketed by day in the overlap join; longer
# and open stays by month.
SHORT_STAY_DAYS = 31


def overlapping_stays(admissions: DataFrame, patients: DataFrame | None = None) -> DataFrame:
    """Pairs of one patient's stays that overlap in time.

    In an overlapping pair the later-starting stay ``b`` starts inside the
    earlier stay ``a``, so each ``b`` is keyed by its start and each ``a`` is
    listed once per bucket it covers; an equi-join on (patient, bucket) then
    meets only stays that can overlap, with no per-patient cross product.
    Short stays are listed per day they cover, so their candidates are
    exactly the stays starting inside them; long and open stays (open ones
    up to the latest admission date in the data) are listed per month.
    With ``patients``, only their stays count; repeats are gone before that
    join, and the next ones use other keys, so a hot patient can be split there.
    """
    stays = admissions.where(
        F.col("admission_date").isNotNull()
        & (F.col("discharge_date").isNull() | (F.col("discharge_date") >= F.col("admission_date")))
    ).select("admission_id", "patient_id", "admission_date", "discharge_date").distinct()
    stays = keep_known_patients(stays, patients) if patients is not None else stays
    last_start = stays.select(F.max("admission_date")).scalar()
    short = F.col("discharge_date").isNotNull() & (
        F.datediff("discharge_date", "admission_date") <= SHORT_STAY_DAYS)
    a_cols = [F.col("patient_id"), F.col("admission_id").alias("a_id"),
              F.col("admission_date").alias("a_start"), F.col("discharge_date").alias("a_end")]
    b_cols = [F.col("patient_id"), F.col("admission_id").alias("b_id"),
              F.col("admission_date").alias("b_start"), F.col("discharge_date").alias("b_end")]
    a_days = stays.where(short & (F.col("discharge_date") > F.col("admission_date"))).select(
        *a_cols, F.explode(F.sequence(F.col("admission_date"),
                                      F.date_sub(F.col("discharge_date"), 1))).alias("bucket"))
    a_months = stays.where(~short).select(
        *a_cols, F.explode(F.sequence(
            _month_index(F.col("admission_date")),
            _month_index(F.least(F.coalesce(F.col("discharge_date"), last_start), last_start)))).alias("bucket"))
    b_days = stays.select(*b_cols, F.col("admission_date").alias("bucket"))
    b_months = stays.select(*b_cols, _month_index(F.col("admission_date")).alias("bucket"))
    a_first = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id")))
    overlap = (
        (F.col("a_end").isNull() | (F.col("b_start") < F.col("a_end")))
        & (F.col("b_end").isNull() | (F.col("a_start") < F.col("b_end")))
    )
    pairs = a_days.join(b_days, ["patient_id", "bucket"]).drop("bucket").unionByName(
        a_months.join(b_months, ["patient_id", "bucket"]).drop("bucket"))
    return (
        pairs.where((F.col("a_id") != F.col("b_id")) & a_first & overlap)
        .select("patient_id",
                F.least("a_id", "b_id").alias("first_admission_id"),
                F.greatest("a_id", "b_id").alias("second_admission_id"),
                F.col("b_start").alias("overlap_start"))
    )


def closed_stays(clean_admissions: DataFrame) -> DataFrame:
    """Distinct staged rows with both dates and no discharge before admission."""
    return clean_admissions.where(
        F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admission_date"))
    ).distinct()


def _week_index(c: F.Column) -> F.Column:
    """Weeks since Monday 1970-01-05, so each bucket runs Monday to Sunday."""
    return F.floor(F.datediff(c, F.lit("1970-01-05").cast(T.DateType())) / 7).cast(T.IntegerType())


def readmissions(clean_admissions: DataFrame, window_days: int = 30) -> DataFrame:
    """Stays starting within ``window_days`` after the same patient's earlier discharge.

    Earlier stays are reduced to one row per (patient, discharge day) holding
    the two largest admission ids (the second is needed when the first is
    the readmitted stay itself). Each such row is listed under the weeks its
    look-ahead window touches (at most ``window_days // 7 + 2``) and
    equi-joined to stays on (patient, start week); the exact window is then
    checked. Candidates per stay are bounded by the calendar days in reach,
    whatever the patient's history.
    """
    stays = closed_stays(clean_admissions)
    keys = ["patient_id", "discharge_date"]
    top1 = stays.groupBy(*keys).agg(F.max("admission_id").alias("top1"))
    top2 = (stays.select(*keys, "admission_id").join(top1, keys)
            .where(F.col("admission_id") < F.col("top1"))
            .groupBy(*keys).agg(F.max("admission_id").alias("top2")))
    earlier = top1.join(top2, keys, "left").select(
        "patient_id", F.col("discharge_date").alias("prev_discharge"), "top1", "top2",
        F.explode(F.sequence(_week_index(F.col("discharge_date")),
                             _week_index(F.date_add(F.col("discharge_date"), window_days)))).alias("week"),
    )
    later = stays.select(*STAY_COLUMNS, "length_of_stay_days",
                         _week_index(F.col("admission_date")).alias("week"))
    prev_id = F.when(F.col("top1") != F.col("admission_id"), F.col("top1")).otherwise(F.col("top2"))
    in_window = (F.col("prev_discharge") <= F.col("admission_date")) & (
        F.col("admission_date") <= F.date_add(F.col("prev_discharge"), window_days))
    candidates = (
        later.join(earlier, ["patient_id", "week"]).where(in_window)
        .select(*STAY_COLUMNS, "length_of_stay_days",
                F.struct(F.col("prev_discharge"), prev_id.alias("prev_id")).alias("prev"))
        .where(F.col("prev.prev_id").isNotNull())
    )
    best = candidates.groupBy(*STAY_COLUMNS, "length_of_stay_days").agg(F.max("prev").alias("prev"))
    return best.select(
        "admission_id", "patient_id", "department", "admission_date",
        F.col("prev.prev_id").alias("previous_admission_id"),
        F.datediff("admission_date", "prev.prev_discharge").alias("days_since_discharge"),
    )


def _levels(intervals: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per-day counts of half-open [start, end) intervals, each ``n`` times, via a difference array.

    Events are summed per (keys, day) first, so the ordered window only sees
    one row per key and event day; days between events are filled in with
    ``sequence``. Only days with a positive count are returned.
    """
    events = intervals.select(*keys, F.col("start").alias("day"), F.col("n").alias("d")).unionByName(
        intervals.select(*keys, F.col("end").alias("day"), (-F.col("n")).alias("d")))
    per_day = events.groupBy(*keys, "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*keys).orderBy("day")
    level = per_day.select(
        *keys, "day",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(name),
        F.lead("day").over(w).alias("next_day"),
    )
    return level.where(F.col(name) > 0).select(
        *keys, F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("census_date"), name)


def _union_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or touching [start, end) intervals per key.

    Intervals are first reduced to the longest one per (keys, start day), so
    the ordered window per key runs over at most one row per calendar day.
    """
    per_start = intervals.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    w = Window.partitionBy(*keys).orderBy("start")
    reach = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = per_start.select(
        *keys, "start", "end",
        F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0).alias("new"),
    )
    islands = flagged.select(
        *keys, "start", "end",
        F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("island"),
    )
    return islands.groupBy(*keys, "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def inpatient_intervals(admissions: DataFrame, as_of: str, since: str | None = None,
                        patients: DataFrame | None = None) -> DataFrame:
    """Times in hospital up to ``as_of``: patient_id, department, start, end (exclusive), n stays.

    Open stays last until ``as_of``. With ``since``, only what lies after it is
    returned, and the scan leaves out stays that ended earlier. With
    ``patients``, only theirs; equal times of one patient are counted before
    that join.
    """
    as_of_date = F.lit(as_of).cast(T.DateType())
    stays = admissions.where(
        F.col("admission_date").isNotNull() & (F.col("admission_date") < as_of_date)
        & (F.col("discharge_date").isNull() | (F.col("discharge_date") >= F.col("admission_date"))))
    start = F.col("admission_date")
    if since:
        since_date = F.lit(since).cast(T.DateType())
        stays = stays.where(F.col("discharge_date").isNull() | (F.col("discharge_date") > since_date))
        start = F.greatest(start, since_date)
    intervals = stays.distinct().select(
        "patient_id", "department", start.alias("start"),
        F.least(F.coalesce(F.col("discharge_date"), as_of_date), as_of_date).alias("end"),
    ).where(F.col("end") > F.col("start")).groupBy("patient_id", "department", "start", "end").agg(
        F.count(F.lit(1)).alias("n"))
    return keep_known_patients(intervals, patients) if patients is not None else intervals


def inpatient_census(intervals: DataFrame) -> DataFrame:
    """Stays at midnight per day and department: census_date, department, inpatients."""
    return _levels(intervals, ["department"], "inpatients").select(
        "census_date", "department", F.col("inpatients").cast("bigint").alias("inpatients"))


def ward_census(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Known patients' stays without a discharge, per department: department, inpatients, longest_since."""
    stays = admissions.where(F.col("admission_date").isNotNull() & F.col("discharge_date").isNull())
    return keep_known_patients(stays, patients).groupBy("department").agg(
        F.count(F.lit(1)).alias("inpatients"), F.min("admission_date").alias("longest_since"))


def bed_occupancy(admissions: DataFrame, as_of: str = "2025-01-01", patients: DataFrame | None = None) -> DataFrame:
    """Midnight census per day and department, open stays counted up to ``as_of``."""
    intervals = inpatient_intervals(admissions, as_of, patients=patients)
    per_patient = _union_intervals(intervals, ["patient_id", "department"]).withColumn("n", F.lit(1))
    present = _levels(per_patient, ["department"], "distinct_patients")
    zero = F.lit(0).cast("bigint")
    stacked = inpatient_census(intervals).withColumn("distinct_patients", zero).unionByName(
        present.select("census_date", "department", zero.alias("inpatients"),
                       F.col("distinct_patients").cast("bigint")))
    return stacked.groupBy("census_date", "department").agg(
        F.sum("inpatients").cast("bigint").alias("inpatients"),
        F.sum("distinct_patients").cast("bigint").alias("distinct_patients"),
    )


def care_episodes(clean_admissions: DataFrame, gap_days: int = 1) -> DataFrame:
    """Chain each patient's back-to-back stays into episodes.

    A stay joins the running episode when it starts at most ``gap_days``
    after the latest discharge of the earlier stays. Stays starting on the
    same day as an earlier stay always join it, so the decision only
    depends on the (patient, admission day) summary: one row per patient and
    day carries the latest discharge, and the ordered window per patient
    runs over those day rows rather than over individual stays.
    """
    stays = closed_stays(clean_admissions)
    days = stays.groupBy("patient_id", "admission_date").agg(
        F.max("discharge_date").alias("day_end"), F.count(F.lit(1)).alias("stays"))
    w = Window.partitionBy("patient_id").orderBy("admission_date")
    reach = F.max("day_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = days.withColumn(
        "new", F.when(reach.isNull() | (F.col("admission_date") > F.date_add(reach, gap_days)), 1)
        .otherwise(0))
    numbered = flagged.withColumn(
        "episode", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    episodes = numbered.groupBy("patient_id", "episode").agg(
        F.min("admission_date").alias("episode_start"), F.max("day_end").alias("episode_end"),
        F.sum("stays").cast("bigint").alias("stays"))
    departments = (
        stays.select("patient_id", "admission_date", "department").where(F.col("department").isNotNull())
        .distinct()
        .join(numbered.select("patient_id", "admission_date", "episode"), ["patient_id", "admission_date"])
        .groupBy("patient_id", "episode").agg(F.count_distinct("department").alias("departments"))
    )
    return episodes.join(departments, ["patient_id", "episode"], "left").select(
        "patient_id", "episode_start", "episode_end", "stays",
        F.coalesce(F.col("departments"), F.lit(0)).cast("bigint").alias("departments"),
    )
