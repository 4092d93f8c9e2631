"""Keep the processed data sets up to date from deliveries alone.

A delivery replaces all rows of the keys it holds. From the rows that go and
the rows that come follow those of every data set behind them:

* a staged table changes by the same keys, cleaned, as far as their patients are known;
* rows of unknown patients wait, and are staged once a delivery brings the patient;
* the admission-billing fact is joined anew for the admissions whose stay or bills changed;
* daily counts and sums are added to, with what goes counted as negative.

All tables are cut into ranges of keys, and only the ranges that a delivery
touches are read and written. Every delivery makes a new version.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cleaning, marts, quality
from ..schema import SOURCES, SPECS, TableSpec
from ..sources.scratch import Scratch
from ..sources.tables import delivery_schema
from ..sources.versions import VersionedTable
from .model import HospitalModel

# Keys per part of a table. Sources number their records in order, so most changes fall into the latest parts.
PART_KEYS = 2_000_000
CHILDREN = ("appointments", "admissions", "billing")
DAILY = {"daily_admissions": ["admission_date", "department"], "daily_appointments": ["appointment_date", "status"]}
TOTALS = "daily_admissions_totals"


def newest_rows(known: DataFrame, delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """Per delivered key the latest row of both, with ``delivered_at``; ties go to the one first by the other columns.

    ``known`` has rows that were delivered earlier, so a delivery that comes
    late or twice does not undo a later one.
    """
    others = [F.asc_nulls_last(c) for c in spec.columns if c != spec.key]
    latest = Window.partitionBy(spec.key).orderBy(F.desc("delivered_at"), *others)
    return known.where(F.col("delivered_at").isNotNull()).unionByName(delivered).withColumn(
        "place", F.row_number().over(latest)).where("place = 1").drop("place")


def row_differences(came: DataFrame, went: DataFrame) -> DataFrame:
    """One row with the numbers of added_rows and removed_rows; equal rows on both sides cancel out."""
    signed = came.withColumn("change", F.lit(1)).unionByName(went.withColumn("change", F.lit(-1)))
    net = signed.groupBy(*came.columns).agg(F.sum("change").alias("change"))
    zero = F.lit(0).cast("long")
    return net.agg(*[F.coalesce(F.sum(F.greatest(sign * F.col("change"), zero)), zero).alias(name)
                     for name, sign in (("added_rows", 1), ("removed_rows", -1))])


class HospitalState:
    """The source tables as delivered so far, and the eight data sets made from them, in versions."""

    def __init__(self, spark: SparkSession, root: str, part_keys: int = PART_KEYS):
        self.spark = spark
        shapes = HospitalModel.from_frames(spark, **{s.name: spark.createDataFrame([], s.schema) for s in SOURCES})

        def ranges(key: str) -> Column:
            return F.coalesce(F.floor(F.col(key) / part_keys), F.lit(-1))

        def table(name: str, schema, part: Column) -> VersionedTable:
            return VersionedTable(spark, f"{root.rstrip('/')}/{name}", schema, part)

        # Bills lie with their admission; those without one, which may be very many, lie by their own key.
        by_stay = F.coalesce(F.floor(F.col("admission_id") / part_keys), -2 - F.abs(ranges("bill_id")))
        staged = {"patients": (shapes.clean_patients, ranges("patient_id")), "doctors": (shapes.doctors, ranges("doctor_id")),
                  "appointments": (shapes.clean_appointments, ranges("appointment_id")),
                  "admissions": (shapes.clean_admissions, ranges("admission_id")), "billing": (shapes.clean_billing, by_stay),
                  "admissions_billing": (shapes.fact_admissions_billing, ranges("admission_id")),
                  "daily_admissions": (shapes.daily_admissions, F.lit(0)),
                  "daily_appointments": (shapes.daily_appointments, F.lit(0))}
        self.raw = {s.name: table(f"raw/{s.name}", delivery_schema(s), ranges(s.key)) for s in SOURCES}
        self.processed = {name: table(f"processed/{name}", frame.schema, part) for name, (frame, part) in staged.items()}
        self.waiting = {c: table(f"waiting/{c}", SPECS[c].schema, F.lit(0)) for c in CHILDREN}
        self.totals = table(f"processed/{TOTALS}", self._totals(shapes.clean_admissions, F.lit(1)).schema, F.lit(0))

    @staticmethod
    def _clean(name: str, rows: DataFrame) -> DataFrame:
        """Rows of known patients in their staged form."""
        return {"appointments": lambda: rows, "admissions": lambda: cleaning.with_length_of_stay(rows),
                "billing": lambda: cleaning.billing_in_cents(rows), "doctors": lambda: rows,
                "patients": lambda: cleaning.clean_patients(rows)}[name]()

    @staticmethod
    def _totals(admissions: DataFrame, change: Column) -> DataFrame:
        """Stays, and days and number of those with a length, per day and department; ``change`` is 1 or -1."""
        days = F.col("length_of_stay_days").cast("long")
        return admissions.groupBy(*DAILY["daily_admissions"]).agg(
            F.sum(change.cast("long")).alias("stays"), F.coalesce(F.sum(change * days), F.lit(0)).cast("long").alias("days"),
            F.coalesce(F.sum(F.when(days.isNotNull(), change)), F.lit(0)).cast("long").alias("ended"))

    @staticmethod
    def _means(totals: DataFrame) -> DataFrame:
        return totals.select(*DAILY["daily_admissions"], F.col("stays").alias("admissions_count"),
                             F.try_divide("days", "ended").alias("avg_length_of_stay"))

    @staticmethod
    def _all(jobs: list[Callable[[], object]]) -> None:
        """Run independent writes at once."""
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            for done in [pool.submit(job) for job in jobs]:
                done.result()

    def start(self, sources: dict[str, DataFrame], version: int) -> None:
        """Take over the source tables as they are and make the data sets from them."""
        never = F.lit(None).cast("timestamp_ntz").alias("delivered_at")
        self._all([lambda s=s: self.raw[s.name].commit(version, sources[s.name].select(*s.columns, never)) for s in SOURCES])
        raw = {s.name: self.raw[s.name].read().select(*s.columns) for s in SOURCES}
        unknown = quality.stored_unknown_ids(raw)["patient_id"]
        staged = {"patients": raw["patients"], "doctors": raw["doctors"]} | {
            c: cleaning.without_unknown_patients(raw[c], unknown) for c in CHILDREN}
        self._all([lambda n=n, rows=rows: self.processed[n].commit(version, self._clean(n, rows)) for n, rows in staged.items()] + [
            lambda c=c: self.waiting[c].commit(version, quality.orphans(raw[c], "patient_id", unknown).unionByName(
                raw[c].where(F.col("patient_id").isNull())))
            for c in CHILDREN])
        admissions = self.processed["admissions"].read()
        self._all([
            lambda: self.processed["admissions_billing"].commit(version, marts.fact_admissions_billing(
                admissions, self.processed["billing"].read())),
            lambda: self.totals.commit(version, self._totals(admissions, F.lit(1))),
            lambda: self.processed["daily_appointments"].commit(version, marts.daily_appointments(
                self.processed["appointments"].read()))])
        self.processed["daily_admissions"].commit(version, self._means(self.totals.read()))

    def _swap(self, table: VersionedTable, version: int, keys: DataFrame, came: DataFrame, went: DataFrame) -> None:
        """Write the parts that change: their rows without those of ``keys``, and what came."""
        parts = table.parts_of(came.unionByName(went))
        if parts:
            kept = table.read(parts=parts).join(keys, keys.columns, "left_anti").select(*came.columns)
            table.commit(version, kept.unionByName(came), parts)

    def _recount(self, name: str, version: int, changes: DataFrame, table: VersionedTable) -> None:
        """Add signed totals to a table of totals; groups without rows are gone."""
        by = DAILY[name]
        measures = [c for c in changes.columns if c not in by]
        summed = table.read().unionByName(changes).groupBy(*by).agg(*[F.sum(c).alias(c) for c in measures])
        table.commit(version, summed.where(F.col(measures[0]) > 0))

    def apply(self, delivered: dict[str, DataFrame], version: int) -> DataFrame:
        """Bring all tables to the state after a delivery; per data set its rows, added_rows and removed_rows.

        ``delivered`` has rows with ``delivered_at`` for each source table.
        Applying a delivery again, or late, changes nothing that it should not.
        """
        scratch = Scratch(self.spark, "refresh")
        came: dict[str, DataFrame] = {}
        went: dict[str, DataFrame] = {}
        keys: dict[str, DataFrame] = {}

        def exchange(spec: TableSpec) -> None:
            name, table = spec.name, self.raw[spec.name]
            keys[name] = scratch.save(delivered[name].select(spec.key).distinct(), f"keys-{name}")
            old = scratch.save(table.read(parts=table.parts_of(keys[name])).join(keys[name], spec.key, "left_semi").select(
                *table.schema.fieldNames()), f"old-{name}")
            new = scratch.save(newest_rows(old, delivered[name], spec), f"new-{name}")
            self._swap(table, version, keys[name], new, old)
            came[name], went[name] = new.select(*spec.columns), old.select(*spec.columns)

        self._all([lambda s=s: exchange(s) for s in SOURCES])
        known = cleaning.known_patient_ids(self.raw["patients"].read())
        first_seen = scratch.save(keys["patients"].join(went["patients"], "patient_id", "left_anti"), "first-seen")

        def stage(name: str) -> None:
            key, added, removed = SPECS[name].key, came[name], went[name]
            if name in CHILDREN:
                waiting = self.waiting[name].read().join(keys[name], key, "left_anti").select(*added.columns)
                released = waiting.join(first_seen, "patient_id", "left_semi").select(*added.columns)
                still = waiting.join(first_seen, "patient_id", "left_anti").select(*added.columns).unionByName(
                    added.join(known, "patient_id", "left_anti").select(*added.columns))
                removed = cleaning.keep_known_patients(removed, known).join(first_seen, "patient_id", "left_anti").select(*removed.columns)
                added = scratch.save(cleaning.keep_known_patients(added, known).unionByName(released), f"staged-{name}")
                self.waiting[name].commit(version, still)
            came[name], went[name] = (scratch.save(self._clean(name, rows), f"{side}-staged-{name}")
                                      for side, rows in (("came", added), ("went", removed)))
            self._swap(self.processed[name], version, keys[name], came[name], went[name])

        self._all([lambda s=s: stage(s.name) for s in SOURCES])

        def join_stays() -> None:
            stays = scratch.save(reduce(DataFrame.unionByName, [rows[n].select("admission_id") for rows in (came, went) for n in (
                "admissions", "billing")]).where(F.col("admission_id").isNotNull()).distinct(), "stays")
            fact = self.processed["admissions_billing"]
            parts = fact.parts_of(stays)

            def changed(name: str) -> DataFrame:
                rows = self.processed[name].read(parts=parts)
                return rows.join(stays, "admission_id", "left_semi").select(*rows.columns)

            went["admissions_billing"] = scratch.save(changed("admissions_billing"), "went-fact")
            came["admissions_billing"] = scratch.save(marts.fact_admissions_billing(
                changed("admissions"), changed("billing")), "came-fact")
            self._swap(fact, version, stays, came["admissions_billing"], went["admissions_billing"])

        def count_days() -> None:
            went["daily_admissions"] = self.processed["daily_admissions"].read()
            self._recount("daily_admissions", version, self._totals(came["admissions"], F.lit(1)).unionByName(
                self._totals(went["admissions"], F.lit(-1))), self.totals)
            self.processed["daily_admissions"].commit(version, self._means(self.totals.read()))
            came["daily_admissions"] = self.processed["daily_admissions"].read()

        def count_bookings() -> None:
            table = self.processed["daily_appointments"]
            went["daily_appointments"] = table.read()
            signed = came["appointments"].withColumn("change", F.lit(1)).unionByName(
                went["appointments"].withColumn("change", F.lit(-1)))
            self._recount("daily_appointments", version, signed.groupBy(*DAILY["daily_appointments"]).agg(
                F.sum("change").alias("appointment_count")), table)
            came["daily_appointments"] = table.read()

        self._all([join_stays, count_days, count_bookings])
        return reduce(DataFrame.unionByName, [
            table.read().agg(F.count(F.lit(1)).alias("rows")).join(F.broadcast(row_differences(came[name], went[name]))).select(
                F.lit(name).alias("dataset"), "rows", "added_rows", "removed_rows") for name, table in self.processed.items()])
