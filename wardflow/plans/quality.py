"""Validation reports over the raw source tables and the staged tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import discovery, quality
from ..schema import BILLING, PATIENTS, SOURCES
from .model import HospitalModel
from .staging import STAGED_CTES


def _raw(model: HospitalModel) -> dict[str, DataFrame]:
    return {s.name: model.raw.table(s.name) for s in SOURCES}


def missing_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows lacking a required field, with the missing fields named."""
    raw = _raw(HospitalModel(spark, folder))
    return reduce(DataFrame.unionByName,
                  [quality.missing_required(raw[s.name], s) for s in SOURCES])


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on more than one raw row per source table, with copies and versions."""
    raw = _raw(HospitalModel(spark, folder))
    return reduce(DataFrame.unionByName, [quality.key_duplicates(raw[s.name], s) for s in SOURCES])


def rejected_patient_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine set for patients."""
    return quality.rejected_rows(HospitalModel(spark, folder).raw.patients, PATIENTS)


def rejected_billing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine set for bills."""
    return quality.rejected_rows(HospitalModel(spark, folder).raw.billing, BILLING)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose foreign key points at no raw parent row."""
    return quality.orphan_references(_raw(HospitalModel(spark, folder)))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and failing per table rule and per foreign key."""
    return quality.quality_summary(_raw(HospitalModel(spark, folder)), list(SOURCES))


def post_load_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Invariants on the staged tables."""
    m = HospitalModel(spark, folder)
    return quality.post_load_checks(m.clean_patients, m.clean_appointments, m.clean_billing)


def unreconciled_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Staged bills whose total is not charges minus insurance."""
    return quality.unreconciled_bills(HospitalModel(spark, folder).clean_billing)


def _staged_tables(m: HospitalModel) -> dict[str, DataFrame]:
    return {"patients": m.clean_patients, "doctors": m.doctors,
            "appointments": m.clean_appointments, "admissions": m.clean_admissions,
            "billing": m.clean_billing}


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, staged and dropped row counts per source table."""
    m = HospitalModel(spark, folder)
    return quality.load_reconciliation(_raw(m), _staged_tables(m), [s.name for s in SOURCES])


def unexpected_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Category values outside each column's known list."""
    return quality.unexpected_category_values(_raw(HospitalModel(spark, folder)), list(SOURCES))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values of every source column."""
    return quality.column_profile(_raw(HospitalModel(spark, folder)))


def discovered_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and one-column dependencies that hold in the source tables, with their exceptions."""
    return discovery.discovered_keys(_raw(HospitalModel(spark, folder)))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the source tables.

MISSING_REQUIRED_FIELDS_SQL = """
SELECT 'patients' AS table_name, patient_id AS record_id,
       list_filter([CASE WHEN patient_id IS NULL THEN 'patient_id' END,
                    CASE WHEN age IS NULL OR isnan(age) THEN 'age' END,
                    CASE WHEN gender IS NULL THEN 'gender' END], lambda x: x IS NOT NULL) AS missing_columns
FROM patients WHERE patient_id IS NULL OR age IS NULL OR isnan(age) OR gender IS NULL
UNION ALL
SELECT 'doctors', doctor_id,
       list_filter([CASE WHEN doctor_id IS NULL THEN 'doctor_id' END,
                    CASE WHEN department IS NULL THEN 'department' END], lambda x: x IS NOT NULL)
FROM doctors WHERE doctor_id IS NULL OR department IS NULL
UNION ALL
SELECT 'appointments', appointment_id,
       list_filter([CASE WHEN appointment_id IS NULL THEN 'appointment_id' END,
                    CASE WHEN patient_id IS NULL THEN 'patient_id' END,
                    CASE WHEN doctor_id IS NULL THEN 'doctor_id' END], lambda x: x IS NOT NULL)
FROM appointments WHERE appointment_id IS NULL OR patient_id IS NULL OR doctor_id IS NULL
UNION ALL
SELECT 'admissions', admission_id,
       list_filter([CASE WHEN admission_id IS NULL THEN 'admission_id' END,
                    CASE WHEN patient_id IS NULL THEN 'patient_id' END,
                    CASE WHEN department IS NULL THEN 'department' END], lambda x: x IS NOT NULL)
FROM admissions WHERE admission_id IS NULL OR patient_id IS NULL OR department IS NULL
UNION ALL
SELECT 'billing', bill_id,
       list_filter([CASE WHEN bill_id IS NULL THEN 'bill_id' END,
                    CASE WHEN patient_id IS NULL THEN 'patient_id' END,
                    CASE WHEN total_bill IS NULL OR isnan(total_bill) THEN 'total_bill' END], lambda x: x IS NOT NULL)
FROM billing WHERE bill_id IS NULL OR patient_id IS NULL OR total_bill IS NULL OR isnan(total_bill)
"""


def _duplicate_keys_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {key} AS record_id, sum(copies) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) GROUP BY {key} HAVING sum(copies) >= 2
"""


DUPLICATE_KEYS_SQL = "SELECT table_name, record_id, CAST(copies AS BIGINT) AS copies, versions FROM (" + \
    " UNION ALL ".join(
        _duplicate_keys_sql(s.name, s.key) for s in SOURCES) + ")"


def _rejected_sql(table: str, key: str, missing: str) -> str:
    return f"""
SELECT DISTINCT * EXCLUDE (key_rows) FROM (
    SELECT *, count(*) OVER (PARTITION BY {key}) AS key_rows FROM {table}
) WHERE key_rows >= 2 OR {missing}
"""


REJECTED_PATIENT_ROWS_SQL = _rejected_sql(
    "patients", "patient_id", "patient_id IS NULL OR age IS NULL OR isnan(age) OR gender IS NULL")
REJECTED_BILLING_ROWS_SQL = _rejected_sql(
    "billing", "bill_id", "bill_id IS NULL OR patient_id IS NULL OR total_bill IS NULL OR isnan(total_bill)")

ORPHAN_REFERENCES_SQL = """
SELECT 'appointments' AS child_table, 'patient_id' AS fk_column, appointment_id AS record_id, patient_id AS missing_id
FROM appointments c WHERE patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION ALL
SELECT 'appointments', 'doctor_id', appointment_id, doctor_id
FROM appointments c WHERE doctor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM doctors d WHERE d.doctor_id = c.doctor_id)
UNION ALL
SELECT 'admissions', 'patient_id', admission_id, patient_id
FROM admissions c WHERE patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION ALL
SELECT 'billing', 'patient_id', bill_id, patient_id
FROM billing c WHERE patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
"""

_REQUIRED_MISSING = {
    "patients": "patient_id IS NULL OR age IS NULL OR isnan(age) OR gender IS NULL",
    "doctors": "doctor_id IS NULL OR department IS NULL",
    "appointments": "appointment_id IS NULL OR patient_id IS NULL OR doctor_id IS NULL",
    "admissions": "admission_id IS NULL OR patient_id IS NULL OR department IS NULL",
    "billing": "bill_id IS NULL OR patient_id IS NULL OR total_bill IS NULL OR isnan(total_bill)",
}

QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{s.name}' AS table_name, 'required_or_duplicate' AS check_name,
        (SELECT count(*) FROM {s.name}) AS checked_rows,
        (SELECT count(*) FROM ({_rejected_sql(s.name, s.key, _REQUIRED_MISSING[s.name])})) AS failing_rows"""
    for s in SOURCES
) + " UNION ALL " + " UNION ALL ".join(
    f"""SELECT '{child}', 'orphan_{fk}', (SELECT count(*) FROM {child}),
        (SELECT count(*) FROM {child} c WHERE {fk} IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{fk} = c.{fk}))"""
    for child, fk, parent in (("appointments", "patient_id", "patients"),
                              ("appointments", "doctor_id", "doctors"),
                              ("admissions", "patient_id", "patients"),
                              ("billing", "patient_id", "patients"))
)

POST_LOAD_CHECKS_SQL = STAGED_CTES + """
SELECT check_name, failing_rows, failing_rows = 0 AS passed FROM (
    SELECT 'patients_unique_id' AS check_name,
           (SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY patient_id) AS n FROM clean_patients)
            WHERE n > 1) AS failing_rows
    UNION ALL
    SELECT 'appointments_known_patient',
           (SELECT count(*) FROM clean_appointments a WHERE patient_id IS NULL
              OR NOT EXISTS (SELECT 1 FROM clean_patients p WHERE p.patient_id = a.patient_id))
    UNION ALL
    SELECT 'billing_reconciles',
           (SELECT count(*) FROM clean_billing
            WHERE service_charges IS NULL OR insurance_amount IS NULL OR total_bill IS NULL
               OR service_charges - insurance_amount - total_bill <> 0)
)
"""

UNRECONCILED_BILLS_SQL = STAGED_CTES + """
SELECT bill_id, service_charges, insurance_amount, total_bill,
       CAST(service_charges - insurance_amount - total_bill AS DECIMAL(12,2)) AS difference
FROM clean_billing
WHERE service_charges IS NULL OR insurance_amount IS NULL OR total_bill IS NULL
   OR service_charges - insurance_amount - total_bill <> 0
"""

LOAD_RECONCILIATION_SQL = STAGED_CTES + """
SELECT table_name, raw_rows, staged_rows, raw_rows - staged_rows AS dropped_rows FROM (
    SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS raw_rows,
           (SELECT count(*) FROM clean_patients) AS staged_rows
    UNION ALL SELECT 'doctors', (SELECT count(*) FROM doctors), (SELECT count(*) FROM doctors)
    UNION ALL SELECT 'appointments', (SELECT count(*) FROM appointments), (SELECT count(*) FROM clean_appointments)
    UNION ALL SELECT 'admissions', (SELECT count(*) FROM admissions), (SELECT count(*) FROM clean_admissions)
    UNION ALL SELECT 'billing', (SELECT count(*) FROM billing), (SELECT count(*) FROM clean_billing)
)
"""


def _category_sql(table: str, column: str, known: tuple[str, ...]) -> str:
    values = ", ".join("'" + v + "'" for v in known)
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS rows
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({values}) GROUP BY {column}"""


UNEXPECTED_CATEGORY_VALUES_SQL = " UNION ALL ".join(
    _category_sql(s.name, c, known) for s in SOURCES for c, known in s.categories.items())


def _profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for c, floating in columns:
        v = f"CASE WHEN isnan({c}) THEN NULL WHEN {c} = 0 THEN 0.0 ELSE {c} END" if floating else c
        parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows,
            count(*) - count({v}) AS nulls, count(DISTINCT {v}) AS distinct_values FROM {table}""")
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(s.name, [(f.name, f.dataType.typeName() == "double") for f in s.schema.fields])
    for s in SOURCES)
