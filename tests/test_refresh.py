"""Deliveries applied to the data sets equal a rebuild, and versions of a table stay apart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from wardflow.plans.model import HospitalModel
from wardflow.sources.versions import VersionedTable


def test_a_version_writes_only_what_it_changes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), spark.range(1).selectExpr("id", "id AS v").schema, F.floor(F.col("id") / 10))
    assert table.read().count() == 0 and table.versions() == []
    table.commit(20250101, spark.range(100).selectExpr("id", "0L AS v"))
    table.commit(20250105, spark.range(40, 50).selectExpr("id", "1L AS v"), [4, 5])
    assert (table.read().count(), table.read(20250101).count(), table.read(parts=[4, 6]).count()) == (90, 100, 20)
    folders = sorted(f for f in os.listdir(tmp_path / "t") if f.startswith("version="))
    assert [sum(f.startswith("part=") for f in os.listdir(tmp_path / "t" / f)) for f in folders] == [10, 1]
    assert table.as_of(20250104) == 20250101 and table.as_of(20241231) is None
    with pytest.raises(ValueError, match="a later one"):
        table.commit(20250105, spark.range(1).selectExpr("id", "id AS v"))
    assert VersionedTable(spark, table.path, table.schema, table.part).retire(0) == []
    assert table.retire(20250105) == [] and table.versions() == [20250105]
    assert table.read().count() == 90 and table.read().agg(F.sum("v")).first()[0] == 10
    folder = tmp_path / "t" / folders[0]
    assert sorted(f for f in os.listdir(folder) if f.startswith("part=")) == [f"part={n}" for n in (0, 1, 2, 3, 6, 7, 8, 9)]


def test_versions_are_written_with_dense_compression(spark, tmp_path):
    numbers = spark.range(10)
    table = VersionedTable(spark, f"{tmp_path}/numbers", numbers.schema, F.lit(0))
    table.commit(0, numbers)
    assert all(f.endswith(".zstd.parquet") for f in table.read().inputFiles())
