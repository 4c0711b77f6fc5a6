"""Unit tests of the operators on small hand-built frames with hand-worked answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import SALES_DATE, parse_date, version_sid, week_start
from tidemark.operators.fiscal import FiscalSpec, fiscal_calendar, freeze_calendar, period_bucket
from tidemark.operators.snapshot import date_spine
from tidemark.operators.temporal import carried_version_join, point_in_time_join, temporal_bridge, \
    versions_to_days

D = dt.date
SPEC_2024 = FiscalSpec(start=D(2024, 1, 1), n_months=3, first_year=2024)


def day(n: int) -> dt.date:
    """d1, d2, ... are consecutive days from 2024-01-01."""
    return D(2024, 1, 1) + dt.timedelta(days=n - 1)


@pytest.fixture(scope="module")
def cal(spark):
    return freeze_calendar(fiscal_calendar(spark, SPEC_2024)).cache()


def _order(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_calendar_months_and_freeze(cal):
    assert cal.count() == 91
    months = rows(cal.groupBy("month").agg(F.min("d_date").alias("a"), F.max("d_date").alias("b")),
                  "month", "a", "b")
    assert months == [(1, D(2024, 1, 1), D(2024, 1, 28)), (2, D(2024, 1, 29), D(2024, 2, 25)),
                      (3, D(2024, 2, 26), D(2024, 3, 31))]
    sol = dict(rows(cal.filter(F.col("d_date").isin(
        [D(2024, 1, 21), D(2024, 1, 22), D(2024, 1, 28), D(2024, 1, 29)])), "d_date", "SOL_date"))
    assert sol == {D(2024, 1, 21): D(2024, 1, 21), D(2024, 1, 22): D(2024, 1, 20),
                   D(2024, 1, 28): D(2024, 1, 20), D(2024, 1, 29): D(2024, 1, 29)}
    last = rows(cal.filter("month = 3 and is_last_week = 1").select("SOL_date").distinct(),
                "SOL_date")
    assert last == [(D(2024, 3, 23),)]


def test_period_buckets(spark):
    df = spark.createDataFrame([(3, 4), (3, 5), (5, 5), (2, 4), (1, 3)], "week int, n_weeks int")
    got = [r[0] for r in df.select(period_bucket()).collect()]
    assert got == [3, 1, 4, 1, 1]


def test_calendar_must_start_on_monday(spark):
    with pytest.raises(ValueError):
        fiscal_calendar(spark, FiscalSpec(start=D(2024, 1, 2)))


OBS = "code string, d_date date, a string, b string"


def test_version_sid_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("00100001", D(2024, 1, 1), D(2099, 12, 31)),
                                (None, D(2024, 1, 1), D(2099, 12, 31))],
                               "c string, s date, e date")
    assert [r[0] for r in df.select(version_sid("c", "s", "e")).collect()] == [
        "00100001|20240101|20991231", None]


def test_point_in_time_join(spark):
    versions = spark.createDataFrame(
        [("c", "v1", D(2024, 1, 1), D(2024, 1, 10)), ("c", "v2", D(2024, 1, 11), D(2024, 1, 20))],
        "k string, sid string, __start_date date, __end_date date")
    facts = spark.createDataFrame([("c", D(2024, 1, 10)), ("c", D(2024, 1, 11)),
                                   ("c", D(2024, 1, 21)), ("c", None)], "fk string, d date")
    got = rows(point_in_time_join(facts, versions, [("fk", "k")], "d"), "d", "sid")
    assert sorted(got, key=str) == sorted([(D(2024, 1, 10), "v1"), (D(2024, 1, 11), "v2"),
                                           (D(2024, 1, 21), None), (None, None)], key=str)


def _ranges(spark, name, pairs):
    return spark.createDataFrame([("k", s, e) for s, e in pairs],
                                 f"{name}_k string, {name}_s date, {name}_e date")


def test_temporal_bridge_two_and_three_way(spark):
    a = _ranges(spark, "a", [(D(2024, 1, 1), D(2024, 1, 10))])
    b = _ranges(spark, "b", [(D(2024, 1, 10), D(2024, 1, 20))])
    c = _ranges(spark, "c", [(D(2024, 1, 11), D(2024, 1, 20))])
    ab = temporal_bridge(a, b, [("a_k", "b_k")], ("a_s", "a_e"), ("b_s", "b_e"))
    assert rows(ab, "__start_date", "__end_date") == [(D(2024, 1, 10), D(2024, 1, 10))]
    assert temporal_bridge(a, c, [("a_k", "c_k")], ("a_s", "a_e"), ("c_s", "c_e")).count() == 0
    x = _ranges(spark, "x", [(D(2024, 1, 1), D(2024, 1, 31))])
    y = _ranges(spark, "y", [(D(2024, 1, 10), D(2024, 2, 10))])
    z = _ranges(spark, "z", [(D(2024, 1, 5), D(2024, 1, 20))])
    xy = temporal_bridge(x, y, [("x_k", "y_k")], ("x_s", "x_e"), ("y_s", "y_e"), "s1", "e1")
    xyz = temporal_bridge(xy, z, [("x_k", "z_k")], ("s1", "e1"), ("z_s", "z_e"))
    assert rows(xyz, "__start_date", "__end_date") == [(D(2024, 1, 10), D(2024, 1, 20))]


def test_parse_date_is_null_when_malformed(spark):
    df = spark.createDataFrame([("05-03-2025",), ("31-02-2025",), ("2025-03-01",), ("",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(parse_date("t", SALES_DATE)).collect()]
    assert got == [D(2025, 3, 5), None, None, None, None]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(D(2024, 1, 7),), (D(2024, 1, 8),), (D(2024, 1, 10),)], "d date")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [
        D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 8)]


def test_date_spine_and_versions_to_days(spark, cal):
    customers = spark.createDataFrame([("c",), ("c",)], "customer string")
    assert date_spine(cal.select("d_date"), customers).count() == 91
    v = spark.createDataFrame([("c", D(2023, 12, 1), D(2024, 1, 3))],
                              T.StructType([T.StructField("c", T.StringType()),
                                            T.StructField("__start_date", T.DateType()),
                                            T.StructField("__end_date", T.DateType())]))
    days = versions_to_days(v, D(2024, 1, 1), D(2024, 3, 31))
    assert rows(days, "d_date") == [(D(2024, 1, 1),), (D(2024, 1, 2),), (D(2024, 1, 3),)]


def test_carried_versions_equal_a_point_in_time_join(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    rnd = random.Random(5)
    versions = []
    for key in ("a", "b", "c", None):
        for n in range(0, 90, 3):  # some days have no version
            versions.append((key, 1, day(n), day(n + rnd.randint(0, 2)), f"{key}{n}"))
    versions.append(("a", 1, day(50), day(40), "inverted"))
    facts = [(rnd.choice(["a", "a", "b", "d", None]), 1, day(rnd.randint(-5, 100)), rnd.randint(0, 9)) for _ in range(400)]
    facts += [("a", 1, None, 1), ("a", None, day(1), 1), facts[0], facts[0]]
    f = spark.createDataFrame(facts, "k string, n int, d date, x int")
    v = spark.createDataFrame(versions, "code string, m int, __start_date date, __end_date date, name string")
    on = [("k", "code"), ("n", "m")]
    want = point_in_time_join(f, v, on, "d")
    for slices in (1, 4):
        got = carried_version_join(f, v, on, "d", slices=slices)
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert carried_version_join(f.limit(0), v, on, "d").count() == 0
    assert carried_version_join(f, v.limit(0), on, "d").filter("name is null").count() == len(facts)
