"""The hospital star schema as lazily composed DataFrames over one data folder.

``HospitalModel`` wires the operators together once, so every job reads
the same definitions: raw tables -> staged tables -> fact -> views.
No attribute runs an action; each is a logical plan that Catalyst optimises
together with whatever the caller adds on top.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, marts
from ..operators.tasks import deal_out
from ..schema import SOURCES
from ..sources.tables import SourceTables


class HospitalModel:
    def __init__(self, spark: SparkSession, folder: str, fmt: str | None = None):
        self.spark = spark
        self.raw = SourceTables(spark, folder, fmt)
        self.rows = 0

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> "HospitalModel":
        """A model over DataFrames already in hand (for example, warehouse tables)."""
        model = cls.__new__(cls)
        model.spark = spark
        model.raw = _FrameTables(tables)
        model.rows = 0
        return model

    # staged tables
    @cached_property
    def clean_patients(self) -> DataFrame:
        return cleaning.clean_patients(self.raw.patients)

    @property
    def doctors(self) -> DataFrame:
        """Doctors are published as stored, without cleaning."""
        return self.raw.doctors

    @cached_property
    def clean_appointments(self) -> DataFrame:
        return cleaning.clean_appointments(self.raw.appointments, self.raw.patients)

    @cached_property
    def clean_admissions(self) -> DataFrame:
        return cleaning.clean_admissions(self.raw.admissions, self.raw.patients)

    @cached_property
    def clean_billing(self) -> DataFrame:
        return cleaning.clean_billing(self.raw.billing, self.raw.patients)

    # Extracts with staged columns but the rows of all patients, for jobs that
    # leave out unknown patients once rows are summed up per patient.
    @cached_property
    def all_admissions(self) -> DataFrame:
        return cleaning.with_length_of_stay(self.raw.admissions)

    @cached_property
    def all_billing(self) -> DataFrame:
        return cleaning.billing_in_cents(self.raw.billing)

    def dealt(self, name: str, key: str) -> DataFrame:
        """A raw table partitioned by ``key`` into tasks of bounded size. Counts its rows, which Parquet files state."""
        table = self.raw.table(name)
        return deal_out(table, key, table.count())

    def in_bounded_tasks(self, *names: str) -> "HospitalModel":
        """The same model with its joins cut into tasks whose size does not grow with the tables.

        ``names`` are the large tables a job joins; the number of tasks follows the
        one with the most rows. The joins partition by patient and by admission, as
        that side of each join is dealt out beforehand.
        """
        rows = max(self.raw.table(name).count() for name in names)
        tables = {spec.name: self.raw.table(spec.name) for spec in SOURCES}
        model = self.from_frames(self.spark, **tables | {"patients": deal_out(tables["patients"], "patient_id", rows)})
        model.rows = rows
        return model

    # star schema
    @cached_property
    def fact_admissions_billing(self) -> DataFrame:
        return marts.fact_admissions_billing(
            self.clean_admissions, deal_out(self.clean_billing, "admission_id", self.rows))

    @cached_property
    def daily_admissions(self) -> DataFrame:
        return marts.daily_admissions(self.clean_admissions)

    @cached_property
    def daily_appointments(self) -> DataFrame:
        return marts.daily_appointments(self.clean_appointments)

    # reporting views
    @cached_property
    def patient_overview(self) -> DataFrame:
        return marts.patient_overview(self.clean_patients)

    @cached_property
    def appointments_with_doctor(self) -> DataFrame:
        return marts.appointments_with_doctor(self.clean_appointments, self.doctors)

    @cached_property
    def admissions_view(self) -> DataFrame:
        return marts.admissions_view(self.fact_admissions_billing)

    @cached_property
    def billing_view(self) -> DataFrame:
        return marts.billing_view(self.fact_admissions_billing)


class _FrameTables:
    def __init__(self, tables: dict[str, DataFrame]):
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self._tables[name]
        except KeyError as e:
            raise AttributeError(name) from e
