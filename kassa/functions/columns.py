"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down to the Parquet scan where Spark can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TENANT = ("company_id", "branch_id")


def ts(text: str) -> Column:
    """A ``timestamp_ntz`` literal (shop-local time, no zone)."""
    return F.lit(text).cast("timestamp_ntz")


def in_range(col: Column, start: str | None, end: str | None) -> Column:
    """Inclusive timestamp range; a NULL time never matches, a NULL bound is open."""
    cond = col.isNotNull()
    if start:
        cond = cond & (col >= ts(start))
    if end:
        cond = cond & (col <= ts(end))
    return cond


def in_days(col: Column, start: str | None, end: str | None) -> Column:
    """Inclusive range on whole days: the date of ``col`` between the two dates."""
    cond = col.isNotNull()
    if start:
        cond = cond & (col >= ts(start[:10] + " 00:00:00"))
    if end:
        cond = cond & (F.to_date(col) <= F.lit(end[:10]).cast("date"))
    return cond


def method_or_uzs(col: Column | str = "payment_method") -> Column:
    """Payment method with NULL read as ``uzs``, applied before grouping."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col, F.lit("uzs"))


def given(col: Column) -> Column:
    """A request field counts as given when it is neither NULL nor empty text."""
    return col.isNotNull() & (col != F.lit(""))


def strip_space(col: Column | str) -> Column:
    """Text without outer white space (tabs and line breaks included)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def contains(col: Column, text: str) -> Column:
    """Case-insensitive "contains" with ``%`` and ``_`` acting as wildcards.

    Backslashes in the search text are doubled so that they match literally
    instead of escaping the next character.
    """
    pattern = "%" + text.replace("\\", "\\\\") + "%"
    return col.ilike(pattern)


def scope(df: DataFrame, company_id: str | None = None, branch_id: str | None = None,
          *, company_col: str = "company_id", branch_col: str = "branch_id") -> DataFrame:
    """Limit rows to one company and/or branch; ``None`` keeps every tenant."""
    if company_id is not None:
        df = df.where(F.col(company_col) == F.lit(company_id))
    if branch_id is not None:
        df = df.where(F.col(branch_col) == F.lit(branch_id))
    return df


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum, typed ``decimal(38,2)`` like every money total we report."""
    col = F.col(col) if isinstance(col, str) else col
    return F.sum(col).cast("decimal(38,2)")


def weekday_name(col: Column) -> Column:
    """English weekday name blank-padded to nine characters ("Monday   ")."""
    return F.rpad(F.date_format(col, "EEEE"), 9, " ")


# Calendar units accepted for report buckets. Units below a day act as a day.
_DAY_UNITS = ("microseconds", "milliseconds", "second", "minute", "hour", "day")
_TRUNC_UNITS = ("week", "month", "quarter", "year")
_YEAR_GROUP_UNITS = ("decade", "century", "millennium")
PERIODS = _DAY_UNITS + _TRUNC_UNITS + _YEAR_GROUP_UNITS


def period_start(col: Column, period: str) -> Column:
    """First day of the calendar bucket of a timestamp, as a date.

    Weeks start on Monday. Decades start in years ending in 0; centuries and
    millennia start in years ending in 01 and 001, as calendar centuries do.
    """
    unit = period.strip().lower()
    day = F.to_date(col)
    if unit in _DAY_UNITS:
        return day
    if unit in _TRUNC_UNITS:
        return F.trunc(day, unit)
    if unit in _YEAR_GROUP_UNITS:
        year = F.year(day)
        if unit == "decade":
            first = year - F.pmod(year, F.lit(10))
        else:
            size = 100 if unit == "century" else 1000
            first = F.floor((year - 1) / F.lit(size)).cast("int") * size + 1
        return F.make_date(first, F.lit(1), F.lit(1))
    raise ValueError(f"unknown period {period!r}; expected one of {', '.join(PERIODS)}")
