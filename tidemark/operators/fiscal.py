"""Fiscal calendar operators: the 4-4-5 calendar, the month-end freeze and the
expansion of half-month org-chart rows to days.

The calendar has one row per day of a bounded span (a few hundred rows per
year), so it is the one side of a join that is always safe to broadcast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import week_start


@dataclass(frozen=True)
class FiscalSpec:
    """A 4-4-5 style fiscal calendar: ``n_months`` months starting on a Monday.

    ``weeks_pattern`` gives the weeks of the first, second and third month of
    each quarter; months 3, 6, 9 and 12 get the last entry.
    """

    start: dt.date = dt.date(2024, 12, 30)
    n_months: int = 6
    first_year: int = 2025
    first_month: int = 1
    weeks_pattern: tuple[int, int, int] = (4, 4, 5)

    def months(self) -> list[tuple[int, int, dt.date, dt.date, int]]:
        """(year, month, first day, last day, weeks) of every fiscal month."""
        if self.start.weekday() != 0:
            raise ValueError(f"fiscal calendar must start on a Monday, got {self.start}")
        out = []
        day = self.start
        for i in range(self.n_months):
            k = self.first_month - 1 + i
            year, month = self.first_year + k // 12, k % 12 + 1
            weeks = self.weeks_pattern[(month - 1) % 3]
            end = day + dt.timedelta(days=7 * weeks - 1)
            out.append((year, month, day, end, weeks))
            day = end + dt.timedelta(days=1)
        return out

    @property
    def end(self) -> dt.date:
        return self.months()[-1][3]


_MONTH_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("month_start", T.DateType(), False),
    T.StructField("eomonth", T.DateType(), False),
    T.StructField("n_weeks", T.IntegerType(), False),
])


def fiscal_calendar(spark: SparkSession, spec: FiscalSpec = FiscalSpec()) -> DataFrame:
    """One row per fiscal day.

    Columns: d_date, year, month, week (week of the month, from 1), day_week
    (1 = Monday ... 7 = Sunday), week_start, eoweek, month_start, eomonth,
    last_week_start, n_weeks, is_last_week (0/1).
    """
    months = spark.createDataFrame(spec.months(), _MONTH_SCHEMA)
    days = months.withColumn("d_date", F.explode(F.sequence("month_start", "eomonth")))
    offset = F.datediff("d_date", "month_start")
    return days.select(
        "d_date",
        "year",
        "month",
        (F.floor(offset / 7) + 1).cast("int").alias("week"),
        ((F.dayofweek("d_date") + 5) % 7 + 1).cast("int").alias("day_week"),
        week_start("d_date").alias("week_start"),
        F.date_add(week_start("d_date"), 6).alias("eoweek"),
        "month_start",
        "eomonth",
        F.date_sub("eomonth", 6).alias("last_week_start"),
        "n_weeks",
        ((F.floor(offset / 7) + 1) == F.col("n_weeks")).cast("int").alias("is_last_week"),
    )


def freeze_calendar(cal: DataFrame, freeze_day: int = 6) -> DataFrame:
    """Add ``SOL_date``: the day whose master data governs each day.

    Every day of a month's last week points to weekday ``freeze_day`` (1 =
    Monday) of the week before; any other day points to itself.  A month with
    a single week has no earlier week, so its last-week days get NULL.
    """
    frozen = F.date_add(F.col("week_start"), freeze_day - 8)
    return cal.withColumn(
        "SOL_date",
        F.when(F.col("is_last_week") == 1,
               F.when(F.col("week") > 1, frozen))
        .otherwise(F.col("d_date")),
    )


def period_bucket(week: str = "week", n_weeks: str = "n_weeks") -> F.Column:
    """The org-chart half-month a calendar week belongs to.

    Four-week months: weeks 1-2 -> 1, weeks 3-4 -> 3.  Five-week months:
    weeks 1-3 -> 1, weeks 4-5 -> 4.  Any other month maps to 1.
    """
    w, n = F.col(week), F.col(n_weeks)
    return (
        F.when(n == 4, F.when(w <= 2, F.lit(1)).otherwise(F.lit(3)))
        .when(n == 5, F.when(w <= 3, F.lit(1)).otherwise(F.lit(4)))
        .otherwise(F.lit(1))
    )


def expand_periods(cal: DataFrame, periodic: DataFrame,
                   year: str = "year", month: str = "month", week: str = "week") -> DataFrame:
    """Turn half-month rows into one row per calendar day they govern.

    Each distinct periodic row applies to every day whose (year, month,
    bucket) equals its (year, month, week); rows with other week values apply
    to no day.  The calendar side is bounded and broadcast.
    """
    days = F.broadcast(cal.select(
        F.col("d_date"), F.col("year").alias("_y"), F.col("month").alias("_m"),
        period_bucket().alias("_b"),
    ))
    rows = periodic.distinct()
    joined = rows.join(
        days,
        (rows[year] == days["_y"]) & (rows[month] == days["_m"]) & (rows[week] == days["_b"]),
        "inner",
    )
    return joined.select("d_date", *[rows[c] for c in periodic.columns])
