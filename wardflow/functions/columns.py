"""Column expressions shared by the jobs.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import MONEY, MONEY_SUM

ColumnOrName = Column | str

# Age group labels of the reporting layer, youngest first.
AGE_GROUPS = ("0-17", "18-35", "36-55", "56-75", "76+")


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NULL for NaN; other values unchanged (floating columns only)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: ColumnOrName, dtype: T.DataType) -> Column:
    """True when a value is NULL, or NaN in a floating column."""
    c = col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def staged_age(c: ColumnOrName = "age") -> Column:
    """Whole years truncated toward zero; NULL, NaN or out-of-range ages become 0."""
    return F.coalesce(nan_to_null(c).try_cast(T.IntegerType()), F.lit(0))


def to_cents(c: ColumnOrName) -> Column:
    """Money as DECIMAL(10,2), rounded half away from zero; NaN or overflow give NULL."""
    return nan_to_null(c).try_cast(MONEY)


def sum_cents(c: ColumnOrName) -> Column:
    """Exact sum of a cents column, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY_SUM)


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month, as a DATE (NULL stays NULL)."""
    return F.trunc(col(c), "month")


def week_start(c: ColumnOrName) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", col(c)).cast(T.DateType())


def iso_weekday(c: ColumnOrName) -> Column:
    """1 = Monday … 7 = Sunday."""
    return (F.weekday(col(c)) + 1).cast(T.IntegerType())


# Reporting age bands with the last year of age in each; all other ages are OLDEST_BAND.
AGE_BANDS = {"0-17": 17, "18-35": 35, "36-55": 55, "56-75": 75}
OLDEST_BAND = "76+"


def age_group_sql(name: str = "age") -> str:
    """The reporting age band of an age in whole years, as a SQL expression."""
    bands = " ".join(f"WHEN {name} <= {last} THEN '{band}'" for band, last in AGE_BANDS.items())
    return f"CASE {bands} ELSE '{OLDEST_BAND}' END"


def month_start_sql(name: str) -> str:
    """``month_start`` as a SQL expression."""
    return f"CAST(date_trunc('month', {name}) AS DATE)"


def money_label(c: ColumnOrName) -> Column:
    """'$' and the amount in whole units with thousands separators (halves to even).

    Rounding happens before formatting, so an amount that rounds to zero
    shows no minus sign; negative amounts read like '$-1,234'.
    """
    return F.concat(F.lit("$"), F.format_number(F.bround(col(c), 0), 0))

