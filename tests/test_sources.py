"""Typed readers: CSV extracts read back exactly as their Parquet originals."""

from __future__ import annotations

import os

from wardflow.plans.model import HospitalModel
from wardflow.operators import reports
from wardflow.schema import SOURCES
from wardflow.sources.tables import SourceTables, write_csv_table

from .oracle import spark_rows


def test_csv_round_trip(spark, odd, scratch_dir):
    parquet = SourceTables(spark, odd)
    for spec in SOURCES:
        write_csv_table(parquet.table(spec.name), os.path.join(scratch_dir, f"{spec.name}.csv"))
    csv = SourceTables(spark, scratch_dir, fmt="csv")
    for spec in SOURCES:
        back = csv.table(spec.name)
        assert back.schema == spec.schema
        assert spark_rows(back) == spark_rows(parquet.table(spec.name)), spec.name
    from_csv = reports.billing_by_department(HospitalModel(spark, scratch_dir, fmt="csv").billing_view)
    from_parquet = reports.billing_by_department(HospitalModel(spark, odd).billing_view)
    assert spark_rows(from_csv) == spark_rows(from_parquet)


def test_integer_text_with_decimal_point(spark, scratch_dir):
    # Made-up extract: an integer column written as 34.0 by a tool that saw NULLs.
    path = os.path.join(scratch_dir, "doctors.csv")
    with open(path, "w") as f:
        f.write('doctor_id,name,department,specialization,experience_years\n'
                '7.0,Dr. A,Emergency,"Trauma, critical care",12.0\n'
                '8,Dr. B,,None,\n')
    rows = SourceTables(spark, scratch_dir, fmt="csv").doctors.orderBy("doctor_id").collect()
    assert [(r.doctor_id, r.specialization, r.experience_years, r.department) for r in rows] == [
        (7, "Trauma, critical care", 12, "Emergency"), (8, "None", None, None)]


def test_inferred_reader_casts_stored_types(spark, scratch_dir):
    from wardflow.schema import SPECS
    from wardflow.sources.tables import read_parquet_inferred, read_parquet_table

    # Made-up file whose id and age were written as 32-bit numbers and whose city is missing.
    path = os.path.join(scratch_dir, "patients.parquet")
    spark.createDataFrame([(1, "A", 34.0, "Male", None, "None")],
                          "patient_id int, name string, age float, gender string, "
                          "registration_date date, insurance_type string").write.parquet(path)
    spec = SPECS["patients"]
    for reader in (read_parquet_table, read_parquet_inferred):
        df = reader(spark, path, spec)
        assert df.schema == spec.schema
        row = df.first()
        assert (row.patient_id, row.age, row.city, row.insurance_type) == (1, 34.0, None, "None")
