"""Large tables are tested against few keys where they lie, without being shuffled."""

from __future__ import annotations

import pytest

from wardflow.operators import quality
from wardflow.plans import stages
from wardflow.schema import SOURCES

ROWS = 20_000


@pytest.fixture()
def tables(spark, tmp_path):
    """Made-up tables too large to broadcast; one key in each is repeated, and every 5000th row has an unknown patient."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    found = {}
    for spec in SOURCES:
        columns = [(f"IF(id = 1, 0, id) AS {f.name}" if f.name == spec.key
                    else f"IF(id % 5000 = 1, -id, id) AS {f.name}" if f.name == "patient_id"
                    else f"CAST({'id' if f.name.endswith('_id') else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}")
                   for f in spec.schema.fields]
        spark.range(ROWS).selectExpr(*columns).write.parquet(f"{tmp_path}/{spec.name}")
        found[spec.name] = spark.read.schema(spec.schema).parquet(f"{tmp_path}/{spec.name}")
    yield found
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_orphans_are_found_in_place(tables, capsys):
    found = quality.orphan_references(tables)
    assert "hashpartitioning" not in plan(found, capsys)
    # Patient 1 and doctor 1 are missing, as their rows carry the key 0.
    assert {(r.child_table, r.fk_column, r.missing_id) for r in found.collect()} == {
        (t, "patient_id", -i) for t in ("appointments", "admissions", "billing") for i in range(1, ROWS, 5000)} | {
        ("appointments", "doctor_id", 1)}


def test_rows_of_repeated_keys_are_found_in_place(tables, capsys):
    spec = next(s for s in SOURCES if s.name == "billing")
    found = quality.rows_with_keys(tables["billing"], quality.repeated_keys(tables["billing"], spec.key), spec.key)
    assert "hashpartitioning" not in plan(found, capsys)
    assert [r.bill_id for r in found.collect()] == [0, 0]


@pytest.mark.parametrize("name", ["appointments", "admissions", "billing"])
def test_tables_are_cleaned_in_place(tables, capsys, name):
    found = stages.cleaned_children(tables)[name]
    assert "hashpartitioning" not in plan(found, capsys)
    assert found.count() == ROWS - ROWS // 5000


def test_patients_are_counted_without_sorting_their_rows(tables, capsys):
    found = stages._data_set_rows(tables)
    assert "Window" not in plan(found, capsys)
    assert {r.dataset: r.rows_before for r in found.collect()}["patients"] == ROWS - 1
