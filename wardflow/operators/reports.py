"""Dashboard and reporting aggregates over the staged tables and views.

Every report is a grouped aggregate: Spark computes a partial aggregate in
each input partition and shuffles only one row per group and partition, so
a hot group (a department, a shared doctor account) costs no more than a
cold one. Windows run only on already aggregated, small inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import iso_weekday, money_label, month_start, sum_cents, week_start
from .cleaning import keep_known_patients


def _count() -> F.Column:
    return F.count(F.lit(1))


def kpi_counts(patient_overview: DataFrame, appointments_with_doctor: DataFrame,
               admissions_view: DataFrame) -> DataFrame:
    """One row of headline counts, each an independent scalar subquery."""
    spark = patient_overview.sparkSession
    return spark.range(1).select(
        patient_overview.select(_count()).scalar().alias("total_patients"),
        appointments_with_doctor.select(_count()).scalar().alias("total_appointments"),
        admissions_view.select(_count()).scalar().alias("total_admissions"),
        admissions_view.select(F.count_distinct("admission_id")).scalar().alias("distinct_admissions"),
    )


def kpi_total_billed(billing_view: DataFrame) -> DataFrame:
    """Sum of patient-owed amounts over billed fact rows, with its whole-unit label."""
    return (
        billing_view.agg(sum_cents("total_bill").alias("total_billed"))
        .select("total_billed", money_label("total_billed").alias("total_billed_label"))
    )


def patients_by_age_group(patient_overview: DataFrame) -> DataFrame:
    return (patient_overview.groupBy("age_group").agg(_count().alias("patients"))
            .orderBy("age_group"))


def patients_by_insurance(patient_overview: DataFrame) -> DataFrame:
    """Patients per insurance type and their share of all patients.

    The total is a scalar subquery over the grouped result (one row per
    insurance type), computed once and inlined as a constant, so neither a
    second pass over the patients nor a single-partition window is needed.
    """
    grouped = patient_overview.groupBy("insurance_type").agg(_count().alias("patients"))
    total = grouped.select(F.sum("patients")).scalar()
    return grouped.select(
        "insurance_type", "patients",
        (F.col("patients").cast("double") / total.cast("double")).alias("share"),
    ).orderBy(F.desc("patients"), F.asc_nulls_first("insurance_type"))


def registrations_by_month(patient_overview: DataFrame) -> DataFrame:
    return (
        patient_overview.where(F.col("registration_month").isNotNull())
        .groupBy("registration_month").agg(_count().alias("registrations"))
        .orderBy("registration_month")
    )


def count_by_desc(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-NULL value of ``key``, largest first, ties by value."""
    return (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(_count().alias(name))
        .orderBy(F.desc(name), F.asc(key))
    )


def appointments_by_status(appointments_with_doctor: DataFrame) -> DataFrame:
    return count_by_desc(appointments_with_doctor, "status", "appointments")


def appointments_by_department(appointments_with_doctor: DataFrame) -> DataFrame:
    return count_by_desc(appointments_with_doctor, "department", "appointments")


def admissions_by_department(admissions_view: DataFrame) -> DataFrame:
    return (
        admissions_view.where(F.col("department").isNotNull()).groupBy("department")
        .agg(_count().alias("admission_rows"),
             F.count_distinct("admission_id").alias("distinct_admissions"))
        .orderBy(F.desc("admission_rows"), F.asc("department"))
    )


def stay_distribution(admissions_view: DataFrame) -> DataFrame:
    """Box-plot statistics of length of stay per department.

    Quantile p sits at 1-based position h = n*p + 0.5, clamped to [1, n],
    interpolated between its neighbours. The work runs on per-(department,
    stay) counts, so windows and lookups see one row per distinct stay value
    instead of one row per admission. Ranks, quartiles and fences are
    windows over the department, and the final statistics one grouped pass
    on the same partitioning, so there is no join back.
    """
    values = admissions_view.where(
        F.col("department").isNotNull() & F.col("length_of_stay_days").isNotNull()
    ).select("department", F.col("length_of_stay_days").alias("v"))
    counts = values.groupBy("department", "v").agg(_count().alias("c"))
    by_dept = Window.partitionBy("department")
    ranked = counts.select(
        "department", "v", "c",
        F.sum("c").over(by_dept.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)).alias("last"),
        F.sum("c").over(by_dept).alias("n"),
    ).withColumn("first", F.col("last") - F.col("c") + 1)

    def position(p: float) -> F.Column:
        h = F.col("n").cast("double") * F.lit(p) + F.lit(0.5)
        return F.least(F.greatest(h, F.lit(1.0)), F.col("n").cast("double"))

    def value_at(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("first") <= rank) & (rank <= F.col("last")), F.col("v"))).over(by_dept)

    quartiles = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = position(p)
        lo, hi = value_at(F.floor(h)), value_at(F.ceil(h))
        quartiles.append((lo.cast("double") + (h - F.floor(h)) * (hi - lo).cast("double")).alias(name))
    with_q = ranked.select("department", "v", "c", "n", *quartiles)
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return (
        with_q.groupBy("department").agg(
            F.first("n").cast("bigint").alias("n"),
            F.min("v").cast("int").alias("min_stay"),
            F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
            F.max("v").cast("int").alias("max_stay"),
            F.min(F.when(F.col("v") >= low_fence, F.col("v"))).cast("int").alias("lower_whisker"),
            F.max(F.when(F.col("v") <= high_fence, F.col("v"))).cast("int").alias("upper_whisker"),
            F.coalesce(F.sum(F.when((F.col("v") < low_fence) | (F.col("v") > high_fence), F.col("c"))),
                       F.lit(0)).cast("bigint").alias("outliers"),
        )
        .orderBy("department")
    )


def billing_by_department(billing_view: DataFrame) -> DataFrame:
    """Total patient-owed billing per admitting department (the flagship report)."""
    return (
        billing_view.where(F.col("department").isNotNull())
        .groupBy("department").agg(sum_cents("total_bill").alias("total_bill"))
        .orderBy("department")
    )


def charges_vs_insurance(billing_view: DataFrame) -> DataFrame:
    return billing_view.select("bill_id", "service_charges", "insurance_amount", "department")


def monthly_billing_by_department(billing_view: DataFrame) -> DataFrame:
    return (
        billing_view.groupBy("billing_month", "department")
        .agg(_count().alias("bills"), sum_cents("total_bill").alias("total_bill"))
        .orderBy(F.asc_nulls_first("billing_month"), F.asc_nulls_first("department"))
    )


def insurance_coverage_by_department(billing_view: DataFrame) -> DataFrame:
    grouped = (
        billing_view.where(F.col("department").isNotNull()).groupBy("department")
        .agg(_count().alias("bills"),
             sum_cents("service_charges").alias("service_charges"),
             sum_cents("insurance_amount").alias("insurance_amount"),
             sum_cents("total_bill").alias("total_bill"))
    )
    share = F.when(
        F.col("service_charges") != 0,
        F.col("insurance_amount").cast("double") / F.col("service_charges").cast("double"),
    )
    return grouped.withColumn("covered_share", share).orderBy("department")


def unlinked_billing_summary(clean_billing: DataFrame, clean_admissions: DataFrame) -> DataFrame:
    """Staged bills by whether they reach the admission fact.

    Bills are summed per admission first, so all outpatient bills, which have
    no admission, are one row when they meet the distinct admission ids.
    """
    per_admission = clean_billing.groupBy("admission_id").agg(
        _count().alias("bills"), F.sum("total_bill").alias("total_bill"))
    admission_ids = (clean_admissions.select("admission_id").distinct()
                     .withColumn("linked", F.lit(True)))
    reason = (
        F.when(F.col("admission_id").isNull(), "outpatient")
        .when(F.col("linked"), "linked")
        .otherwise("unknown_admission")
    )
    return (
        per_admission.join(admission_ids, "admission_id", "left")
        .groupBy(reason.alias("reason"))
        .agg(F.sum("bills").alias("bills"), sum_cents("total_bill").alias("total_bill"))
        .orderBy("reason")
    )


def top_patients_by_spend(billing: DataFrame, patients: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` known patients owing the most; a per-partition top-k then a final merge.

    ``billing`` has amounts in cents. Bills are summed per patient before
    unknown patients are left out, so a patient with many bills moves as one row
    per partition.
    """
    per_patient = keep_known_patients(billing.groupBy("patient_id").agg(
        _count().alias("bills"), sum_cents("total_bill").alias("total_bill")), patients)
    top = per_patient.orderBy(F.desc("total_bill"), F.asc("patient_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_bill"), F.asc("patient_id")))
    return top.select(rank.cast("int").alias("rank"), "patient_id", "bills", "total_bill") \
        .orderBy("rank")


def billing_by_insurance_type(billing: DataFrame, clean_patients: DataFrame) -> DataFrame:
    """Bills (amounts in cents) of known patients, summed per patient before the join."""
    patients = clean_patients.select("patient_id", "insurance_type")
    per_patient = billing.groupBy("patient_id").agg(
        _count().alias("bills"), F.sum("total_bill").alias("total_bill"))
    return (
        per_patient.join(patients, "patient_id")
        .groupBy("insurance_type")
        .agg(F.sum("bills").alias("bills"), _count().alias("patients"),
             sum_cents("total_bill").alias("total_bill"))
        .orderBy(F.asc_nulls_first("insurance_type"))
    )


def department_monthly_scorecard(clean_admissions: DataFrame, appointments_with_doctor: DataFrame,
                                 billing_view: DataFrame) -> DataFrame:
    """Per (department, month): admissions, stay, appointments and billed amounts.

    Each source is aggregated on its own (partial aggregation, one shuffle),
    then the three small results are stacked and summed by key, which avoids
    two full outer joins.
    """
    zero = F.lit(0).cast("bigint")
    adm = (
        clean_admissions.select("department", month_start("admission_date").alias("month"),
                                "patient_id", "length_of_stay_days")
        .where(F.col("department").isNotNull() & F.col("month").isNotNull())
        .groupBy("department", "month")
        .agg(_count().alias("admissions"), F.count_distinct("patient_id").alias("distinct_patients"),
             F.sum("length_of_stay_days").cast("bigint").alias("stay_sum"),
             F.count("length_of_stay_days").alias("stay_n"))
        .select("department", "month", "admissions", "distinct_patients", "stay_sum", "stay_n",
                zero.alias("appointments"), zero.alias("billed_rows"),
                F.lit(0).cast("decimal(20,2)").alias("total_billed"))
    )
    appt = (
        appointments_with_doctor.select("department", F.col("appointment_month").alias("month"))
        .where(F.col("department").isNotNull() & F.col("month").isNotNull())
        .groupBy("department", "month").agg(_count().alias("appointments"))
        .select("department", "month", zero.alias("admissions"), zero.alias("distinct_patients"),
                F.lit(None).cast("bigint").alias("stay_sum"), zero.alias("stay_n"),
                "appointments", zero.alias("billed_rows"),
                F.lit(0).cast("decimal(20,2)").alias("total_billed"))
    )
    bill = (
        billing_view.select("department", F.col("billing_month").alias("month"), "total_bill")
        .where(F.col("department").isNotNull() & F.col("month").isNotNull())
        .groupBy("department", "month")
        .agg(_count().alias("billed_rows"), sum_cents("total_bill").alias("total_billed"))
        .select("department", "month", zero.alias("admissions"), zero.alias("distinct_patients"),
                F.lit(None).cast("bigint").alias("stay_sum"), zero.alias("stay_n"),
                zero.alias("appointments"), "billed_rows", "total_billed")
    )
    combined = adm.unionByName(appt).unionByName(bill).groupBy("department", "month").agg(
        F.sum("admissions").alias("admissions"),
        F.sum("distinct_patients").alias("distinct_patients"),
        F.sum("stay_sum").alias("stay_sum"), F.sum("stay_n").alias("stay_n"),
        F.sum("appointments").alias("appointments"), F.sum("billed_rows").alias("billed_rows"),
        sum_cents("total_billed").alias("total_billed"),
    )
    return combined.select(
        "department", "month",
        F.col("admissions").cast("bigint").alias("admissions"),
        F.col("distinct_patients").cast("bigint").alias("distinct_patients"),
        F.when(F.col("stay_n") > 0, F.col("stay_sum").cast("double") / F.col("stay_n"))
        .alias("avg_length_of_stay"),
        F.col("appointments").cast("bigint").alias("appointments"),
        F.col("billed_rows").cast("bigint").alias("billed_rows"),
        "total_billed",
    ).orderBy("department", "month")


def status_counts(status: str) -> F.Column:
    return F.count(F.when(F.col("status") == status, 1))


def doctor_workload(clean_appointments: DataFrame) -> DataFrame:
    grouped = (
        clean_appointments.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id")
        .agg(_count().alias("appointments"), F.count_distinct("patient_id").alias("distinct_patients"),
             status_counts("Completed").alias("completed"),
             status_counts("Cancelled").alias("cancelled"),
             status_counts("No-show").alias("no_shows"))
    )
    held = F.col("completed") + F.col("no_shows")
    return grouped.withColumn(
        "no_show_rate", F.when(held > 0, F.col("no_shows").cast("double") / held)
    ).orderBy("doctor_id")


def patient_activity_summary(clean_patients: DataFrame, appointments: DataFrame,
                             admissions: DataFrame, billing: DataFrame) -> DataFrame:
    """One line per staged patient.

    The three activity tables (amounts in cents) are aggregated by patient_id
    first, where they lie; the joins then leave out unknown patients and meet
    inputs that are already hash-partitioned on patient_id, so they add no
    further shuffle of the activity rows.
    """
    appts = appointments.groupBy("patient_id").agg(
        _count().alias("appointments"),
        status_counts("Completed").alias("completed_appointments"),
        F.max(F.when(F.col("status") == "Completed", F.col("appointment_date")))
        .alias("last_completed_date"),
    )
    adms = admissions.groupBy("patient_id").agg(
        F.count_distinct("admission_id").alias("admissions"))
    bills = billing.groupBy("patient_id").agg(
        _count().alias("bills"), sum_cents("total_bill").alias("total_billed"))
    zero = F.lit(0).cast("bigint")
    return (
        clean_patients.select("patient_id")
        .join(appts, "patient_id", "left").join(adms, "patient_id", "left")
        .join(bills, "patient_id", "left")
        .select(
            "patient_id",
            F.coalesce("appointments", zero).alias("appointments"),
            F.coalesce("completed_appointments", zero).alias("completed_appointments"),
            "last_completed_date",
            F.coalesce("admissions", zero).alias("admissions"),
            F.coalesce("bills", zero).alias("bills"),
            F.coalesce("total_billed", F.lit(0).cast("decimal(20,2)")).alias("total_billed"),
        )
    )


def no_show_rates(clean_appointments: DataFrame) -> DataFrame:
    held = clean_appointments.where(
        F.col("appointment_date").isNotNull() & F.col("status").isin("Completed", "No-show"))
    return (
        held.groupBy("visit_type", iso_weekday("appointment_date").alias("weekday"))
        .agg(_count().alias("appointments"), status_counts("No-show").alias("no_shows"))
        .withColumn("no_show_rate", F.col("no_shows").cast("double") / F.col("appointments"))
        .orderBy(F.asc_nulls_first("visit_type"), "weekday")
    )


def admissions_by_age_group(admissions: DataFrame, patient_overview: DataFrame) -> DataFrame:
    """Admissions of known patients, summed per patient and department before the join."""
    groups = patient_overview.select("patient_id", "age_group")
    per_patient = admissions.groupBy("patient_id", "department").agg(
        _count().alias("admissions"), F.sum("length_of_stay_days").alias("stay_sum"),
        F.count("length_of_stay_days").alias("stay_n"))
    return (
        per_patient.join(groups, "patient_id")
        .groupBy("age_group", "department")
        .agg(F.sum("admissions").alias("admissions"),
             F.try_divide(F.sum("stay_sum").cast("double"), F.sum("stay_n")).alias("avg_length_of_stay"))
        .orderBy("age_group", F.asc_nulls_first("department"))
    )


def registration_cohort_activity(clean_patients: DataFrame, appointments: DataFrame) -> DataFrame:
    """Distinct patients of each registration-month cohort completing a visit k months later.

    Visits are reduced to one row per patient and month before they meet the patients.
    """
    cohorts = clean_patients.where(F.col("registration_date").isNotNull()).select(
        "patient_id", month_start("registration_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    visits = appointments.where(
        (F.col("status") == "Completed") & F.col("appointment_date").isNotNull()
    ).select("patient_id", month_start("appointment_date").alias("visit_month")).distinct()
    months_after = F.months_between("visit_month", "cohort_month").cast("int")
    active = (
        visits.join(cohorts, "patient_id")
        .select("cohort_month", months_after.alias("months_after"), "patient_id")
        .where(F.col("months_after") >= 0)
        .groupBy("cohort_month", "months_after")
        .agg(F.count_distinct("patient_id").alias("active_patients"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_size", "active_patients"
    ).orderBy("cohort_month", "months_after")


def upcoming_appointments_by_week(appointments_with_doctor: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    booked = appointments_with_doctor.where(
        (F.col("status") == "Scheduled") & (F.col("appointment_date") >= F.lit(as_of).cast(T.DateType())))
    return (
        booked.groupBy(week_start("appointment_date").alias("week_start"), "department")
        .agg(_count().alias("appointments"), F.count_distinct("patient_id").alias("distinct_patients"))
        .orderBy("week_start", F.asc_nulls_first("department"))
    )


def admission_billing_coverage(clean_admissions: DataFrame, clean_billing: DataFrame) -> DataFrame:
    """Per department and admission month: admissions, how many have a bill, and amounts.

    Bills are first summed per admission (a partial aggregate), so the join
    meets one row per billed admission and no admission is counted once per
    bill. An admission with versions in two departments counts in both.
    """
    admitted = clean_admissions.where(
        F.col("department").isNotNull() & F.col("admission_date").isNotNull()
    ).select("department", month_start("admission_date").alias("month"), "admission_id").distinct()
    owed = clean_billing.where(F.col("admission_id").isNotNull()).groupBy("admission_id").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("total_bill").alias("owed"))
    grouped = admitted.join(owed, "admission_id", "left").groupBy("department", "month").agg(
        _count().alias("admissions"), F.count("bills").alias("billed_admissions"),
        sum_cents("owed").alias("total_billed"))
    return grouped.select(
        "department", "month", "admissions", "billed_admissions",
        (F.col("billed_admissions") / F.col("admissions")).alias("coverage"),
        "total_billed",
        F.when(F.col("billed_admissions") > 0,
               F.col("total_billed").cast("double") / F.col("billed_admissions")).alias("billed_per_admission"),
    ).orderBy("department", "month")
