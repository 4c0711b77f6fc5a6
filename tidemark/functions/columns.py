"""Column expressions shared by the operators: keys, dates, null-safe comparisons.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a version that is still valid.
OPEN_END = dt.date(2099, 12, 31)

# Date layouts used by the exports and by the surrogate keys.
KEY_DATE = "yyyyMMdd"
BRIDGE_DATE = "yyyy-MM-dd"
SALES_DATE = "dd-MM-yyyy"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def version_sid(code: str | Column, start: str | Column, end: str | Column,
                fmt: str = KEY_DATE) -> Column:
    """Surrogate key of one version: ``code|start|end`` with formatted dates.

    NULL when any part is NULL (``concat``, not ``concat_ws``).
    """
    return F.concat(
        col_(code), F.lit("|"),
        F.date_format(col_(start), fmt), F.lit("|"),
        F.date_format(col_(end), fmt),
    )


def composite_key(*parts: str | Column) -> Column:
    """Pipe-joined key; NULL when any part is NULL."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("|"))
        cols.append(col_(p))
    return F.concat(*cols)


def code_of_key(key: str | Column) -> Column:
    """Business code of a surrogate key: the part before the first ``|``."""
    return F.substring_index(col_(key), "|", 1)


def parse_date(text: str | Column, fmt: str) -> Column:
    """Parse text as a date; NULL when empty or malformed (never an error)."""
    return F.try_to_date(col_(text), fmt)


def open_ended(end: str | Column) -> Column:
    """A NULL end date means the version is still open."""
    return F.coalesce(col_(end), F.lit(OPEN_END))


def active_flag(end: str | Column, as_of: dt.date) -> Column:
    """1 when the version's end is on or after ``as_of``, else 0."""
    return (col_(end) >= F.lit(as_of)).cast("int")


def week_start(d: str | Column) -> Column:
    """Monday on or before ``d`` (weeks run Monday to Sunday)."""
    c = col_(d)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def is_flag(c: str | Column, value: str = "1") -> Column:
    """Exact text flag test; NULL is false."""
    return F.coalesce(col_(c) == F.lit(value), F.lit(False))


def same_tuple(a: Column, b: Column) -> Column:
    """Null-safe equality of two structs: NULL fields equal NULL fields."""
    return a.eqNullSafe(b)


def to_whole_number(text: str | Column) -> Column:
    """Text read as a whole number; NULL when absent or not a whole number."""
    t = col_(text)
    return F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.cast("bigint"))


def day_bit(day: str | Column) -> Column:
    """The place of a day in a ``day_set``."""
    return F.pmod(F.unix_date(col_(day)), F.lit(64))


def day_set(day: str | Column) -> Column:
    """Aggregate: the days of a group as the bits of one number.  They must lie within 64
    days of each other, as those of a fiscal month do."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), day_bit(day)))
