"""Table specifications for the hospital operations model.

One spec per source table drives typed reads, validation rules and the
foreign-key checks, so the rules live in one place instead of being
repeated by every job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    categories: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def file_name(self) -> str:
        """Name of the extract file this table arrives as."""
        return f"{self.name}.csv"


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Known value lists of the category columns, as the source systems define them.
GENDERS = ("Male", "Female", "Other")
INSURANCE_TYPES = ("Private", "Government", "None", "Corporate")
DEPARTMENTS = (
    "Cardiology", "Neurology", "Orthopedics", "Pediatrics",
    "Oncology", "General Medicine", "Emergency", "Radiology",
)
APPOINTMENT_STATUSES = ("Scheduled", "Completed", "Cancelled", "No-show")
VISIT_TYPES = ("New", "Follow-up", "Emergency", "Consultation")

PATIENTS = TableSpec(
    name="patients",
    schema=_struct(
        ("patient_id", T.LongType()),
        ("name", T.StringType()),
        ("age", T.DoubleType()),
        ("gender", T.StringType()),
        ("city", T.StringType()),
        ("registration_date", T.DateType()),
        ("insurance_type", T.StringType()),
    ),
    key="patient_id",
    required=("patient_id", "age", "gender"),
    categories={"gender": GENDERS, "insurance_type": INSURANCE_TYPES},
)

DOCTORS = TableSpec(
    name="doctors",
    schema=_struct(
        ("doctor_id", T.LongType()),
        ("name", T.StringType()),
        ("department", T.StringType()),
        ("specialization", T.StringType()),
        ("experience_years", T.IntegerType()),
    ),
    key="doctor_id",
    required=("doctor_id", "department"),
    categories={"department": DEPARTMENTS},
)

APPOINTMENTS = TableSpec(
    name="appointments",
    schema=_struct(
        ("appointment_id", T.LongType()),
        ("patient_id", T.LongType()),
        ("doctor_id", T.LongType()),
        ("appointment_date", T.DateType()),
        ("status", T.StringType()),
        ("visit_type", T.StringType()),
    ),
    key="appointment_id",
    required=("appointment_id", "patient_id", "doctor_id"),
    foreign_keys=(
        ForeignKey("patient_id", "patients", "patient_id"),
        ForeignKey("doctor_id", "doctors", "doctor_id"),
    ),
    categories={"status": APPOINTMENT_STATUSES, "visit_type": VISIT_TYPES},
)

ADMISSIONS = TableSpec(
    name="admissions",
    schema=_struct(
        ("admission_id", T.LongType()),
        ("patient_id", T.LongType()),
        ("department", T.StringType()),
        ("admission_date", T.DateType()),
        ("discharge_date", T.DateType()),
    ),
    key="admission_id",
    required=("admission_id", "patient_id", "department"),
    foreign_keys=(ForeignKey("patient_id", "patients", "patient_id"),),
    categories={"department": DEPARTMENTS},
)

BILLING = TableSpec(
    name="billing",
    schema=_struct(
        ("bill_id", T.LongType()),
        ("patient_id", T.LongType()),
        ("admission_id", T.LongType()),
        ("service_charges", T.DoubleType()),
        ("insurance_amount", T.DoubleType()),
        ("total_bill", T.DoubleType()),
    ),
    key="bill_id",
    required=("bill_id", "patient_id", "total_bill"),
    foreign_keys=(ForeignKey("patient_id", "patients", "patient_id"),),
)

PIPELINE_AUDIT = TableSpec(
    name="pipeline_audit",
    schema=_struct(
        ("id", T.LongType()),
        ("run_time", T.TimestampNTZType()),
        ("status", T.StringType()),
        ("message", T.StringType()),
    ),
    key="id",
    required=("id", "status"),
)

INGESTION_METADATA = TableSpec(
    name="ingestion_metadata",
    schema=_struct(
        ("id", T.LongType()),
        ("file_name", T.StringType()),
        ("ingested_at", T.TimestampNTZType()),
        ("row_count", T.LongType()),
        ("status", T.StringType()),
    ),
    key="id",
    required=("id", "file_name", "ingested_at", "row_count", "status"),
)

# The five source extracts, in load order (parents before children).
SOURCES: tuple[TableSpec, ...] = (PATIENTS, DOCTORS, APPOINTMENTS, ADMISSIONS, BILLING)
LOGS: tuple[TableSpec, ...] = (PIPELINE_AUDIT, INGESTION_METADATA)
SPECS: dict[str, TableSpec] = {s.name: s for s in SOURCES + LOGS}

# Staged money columns hold exact cents.
MONEY = T.DecimalType(10, 2)
# Sums of money: wide enough for any realistic total.
MONEY_SUM = T.DecimalType(20, 2)
MONEY_COLUMNS = ("service_charges", "insurance_amount", "total_bill")
