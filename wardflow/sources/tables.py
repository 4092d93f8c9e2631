"""Typed readers for the source extracts and the two control logs.

Each table is one Parquet (or CSV) file or folder named after the table.
Reads apply the declared schema from ``wardflow.schema`` so that a column's
type never depends on inference, and column selection and filters reach
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import SPECS, TableSpec


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def delivery_schema(spec: TableSpec) -> T.StructType:
    """The columns of a table's deliveries: its own and ``delivered_at``."""
    return T.StructType([*spec.schema.fields, T.StructField("delivered_at", T.TimestampNTZType())])


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to the declared types."""
    have = set(df.columns)
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet table with its declared schema.

    Declaring the schema spares the driver from reading file footers to infer
    it. Spark's Parquet reader widens compatible stored types (for example
    32- to 64-bit integers, float to double), but it does not check every
    pairing: an integer column declared as a date would be read as days. The
    declared types are the extract's contract; for files that may not honour
    it, use ``read_parquet_inferred``.
    """
    return spark.read.schema(spec.schema).parquet(path)


def read_parquet_inferred(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet table with the types its files carry, then cast to the spec.

    Costs a footer read on the driver, but converts any stored type with
    Spark's cast rules (unconvertible values become NULL under ``try_cast``).
    """
    df = spark.read.parquet(path)
    if [(f.name, f.dataType) for f in df.schema.fields] == [
        (f.name, f.dataType) for f in spec.schema.fields
    ]:
        return df
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in spec.schema.fields
    ])


def read_csv_text(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The spec's columns of a CSV extract with a header, as text; empty fields are NULL.

    A column that the file lacks is an error.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("nullValue", "").option("emptyValue", "").csv(path))
    if missing := [f.name for f in spec.schema.fields if f.name not in raw.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return raw.select(*[F.nullif(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in spec.columns])


def parsed(name: str, dtype: T.DataType) -> Column:
    """A text column's values in a type; NULL where they do not fit.

    Whole numbers are digits, which may end in ``.0``, and dates are written
    as YYYY-MM-DD; nothing is rounded, cut off or filled in.
    """
    text = F.col(name)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?\z"), text.try_cast("decimal(38,6)").try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast(dtype))
    return text.try_cast(dtype)


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a CSV extract with a header in its declared types.

    Values that do not fit their column's type become NULL instead of failing
    the job; ``unreadable_values`` lists them. The text ``None`` stays a value.
    """
    return read_csv_text(spark, path, spec).select(*[parsed(f.name, f.dataType).alias(f.name) for f in spec.schema.fields])


def unreadable_values(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Non-empty values of a CSV extract that do not fit their column: record_id (as text), column_name, value."""
    found = F.array_compact(F.array(*[
        F.when(F.col(f.name).isNotNull() & parsed(f.name, f.dataType).isNull(),
               F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value")))
        for f in spec.schema.fields]))
    return read_csv_text(spark, path, spec).select(F.col(spec.key).alias("record_id"), F.inline(found))


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as a CSV folder with a header line, readable back unchanged.

    NULL is an empty field and an empty string is written quoted, so the two
    stay apart; fields with delimiters, quotes or line breaks are quoted;
    leading and trailing spaces are kept; dates are written as YYYY-MM-DD.
    """
    (df.write.mode(mode).option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("quoteAll", False).option("escape", '"').option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


class SourceTables:
    """The raw tables of one data folder, read lazily with their declared types.

    Without ``fmt``, a table is read from ``<name>.csv`` if the folder has that
    and no ``<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def _has(self, name: str, fmt: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(table_path(self.folder, name, fmt))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def exists(self, name: str) -> bool:
        return self._has(name, self.format_of(name))

    def format_of(self, name: str) -> str:
        return self.fmt or ("csv" if self._has(name, "csv") and not self._has(name, "parquet") else "parquet")

    def path(self, name: str) -> str:
        return table_path(self.folder, name, self.format_of(name))

    def table(self, name: str) -> DataFrame:
        """The table as a DataFrame; one relation per table, so files are listed once."""
        if name not in self._frames:
            spec = SPECS[name]
            if self.format_of(name) == "csv":
                self._frames[name] = read_csv_table(self.spark, self.path(name), spec)
            else:
                self._frames[name] = read_parquet_table(self.spark, self.path(name), spec)
        return self._frames[name]

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @property
    def doctors(self) -> DataFrame:
        return self.table("doctors")

    @property
    def appointments(self) -> DataFrame:
        return self.table("appointments")

    @property
    def admissions(self) -> DataFrame:
        return self.table("admissions")

    @property
    def billing(self) -> DataFrame:
        return self.table("billing")

    @property
    def pipeline_audit(self) -> DataFrame:
        return self.table("pipeline_audit")

    @property
    def ingestion_metadata(self) -> DataFrame:
        return self.table("ingestion_metadata")
