"""Temporal join operators over closed validity intervals.

* ``point_in_time_join``: attach the version(s) valid on a row's date.
* ``carried_version_join``: the same for keys with very many versions, none of which overlap.
* ``temporal_bridge``: intersect the validity of versions of related entities.
* ``effective_rule_join``: attach effective-dated rules.
* ``split_at_boundaries``: one timeline per key out of several version tables.
* ``versions_to_days``: expand versions to one row per calendar day.

Joins always carry an equality on the business key next to the range
predicate, so Spark plans a hash or sort-merge join with a residual filter
rather than a nested loop; adaptive execution splits a key that holds a large
share of the rows.  The only nested-loop shapes left are against the
bounded calendar, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    on: Sequence[tuple[str, str]],
    date: str,
    start: str = "__start_date",
    end: str = "__end_date",
    how: str = "left",
) -> DataFrame:
    """Join each fact row to the versions of its key whose range contains ``date``.

    ``on`` pairs fact columns with version columns.  ``how='left'`` keeps
    facts without a valid version (version columns NULL); ``'left_semi'``
    keeps only facts that have one.  A NULL date matches nothing.
    """
    cond = None
    for f_col, v_col in on:
        c = facts[f_col] == versions[v_col]
        cond = c if cond is None else cond & c
    d = facts[date]
    cond = cond & (d >= versions[start]) & (d <= versions[end])
    return facts.join(versions, cond, how)


def carried_version_join(
    facts: DataFrame,
    versions: DataFrame,
    on: Sequence[tuple[str, str]],
    date: str,
    start: str = "__start_date",
    end: str = "__end_date",
    slices: int = 8,
) -> DataFrame:
    """Join each fact row to the version of its key that is valid on ``date``, at most one.

    For versions that do not overlap.  Facts and versions are merged in date order and the
    last version is carried forward, so a key with many versions costs their number plus
    that of its facts, where ``point_in_time_join`` pairs each fact with all of them.
    A key's facts are spread over ``slices`` groups, each with its own copy of the versions,
    so that no task gets all rows of a key.  All facts are kept; a NULL key or date
    matches nothing.  Columns: those of ``facts``, then those of ``versions``.
    """
    keys = [f"_key{i}" for i in range(len(on))]
    fact, version = (F.struct(*[df[c] for c in df.columns]) for df in (facts, versions))
    known = versions.filter(F.col(start) <= F.col(end)).dropna(subset=[v for _, v in on])
    begins = known.select(*[F.col(v).alias(k) for k, (_, v) in zip(keys, on)],
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("_slice"),
                          F.col(start).alias("_at"), F.lit(0).alias("_is_fact"), version.alias("_version"))
    asked = facts.select(*[F.col(f).alias(k) for k, (f, _) in zip(keys, on)],
                         F.pmod(F.xxhash64(*facts.columns), F.lit(slices)).alias("_slice"),
                         F.col(date).alias("_at"), F.lit(1).alias("_is_fact"), fact.alias("_fact"))
    so_far = (Window.partitionBy(*keys, "_slice").orderBy("_at", "_is_fact")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = begins.unionByName(asked, allowMissingColumns=True).withColumn(
        "_last", F.last("_version", ignorenulls=True).over(so_far)).filter("_is_fact = 1")
    valid = F.when(F.col("_at") <= F.col("_last")[end], F.col("_last"))
    return merged.select("_fact", valid.alias("_valid")).select(
        *[F.col("_fact")[c].alias(c) for c in facts.columns],
        *[F.col("_valid")[c].alias(c) for c in versions.columns])


def temporal_bridge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_range: tuple[str, str],
    right_range: tuple[str, str],
    start: str = "__start_date",
    end: str = "__end_date",
) -> DataFrame:
    """Intersect the validity of two versioned tables.

    One row per pair of versions with equal keys whose closed ranges share at
    least one day; ``start`` is the later start and ``end`` the
    earlier end.  Pairs without an overlap give no row.  Fold it over a list
    of tables for a three-way bridge.
    """
    ls, le = left[left_range[0]], left[left_range[1]]
    rs, re = right[right_range[0]], right[right_range[1]]
    # The two ranges share at least one day (an inverted range shares none).
    cond = (ls <= re) & (rs <= le) & (ls <= le) & (rs <= re)
    for l_col, r_col in on:
        cond = (left[l_col] == right[r_col]) & cond
    joined = left.join(right, cond, "inner")
    return joined.withColumn(start, F.greatest(ls, rs)).withColumn(end, F.least(le, re))


def effective_rule_join(
    df: DataFrame,
    rules: DataFrame,
    on: Sequence[tuple[str, str]],
    date: str,
    start: str = "start_date",
    end: str = "end_date",
    how: str = "inner",
) -> DataFrame:
    """Attach the effective-dated rules in force on ``date``.

    Without key pairs this is a range join only, so ``df`` must then be a small
    table such as the calendar, marked for broadcast.
    """
    cond = (df[date] >= rules[start]) & (df[date] <= rules[end])
    for d_col, r_col in on:
        cond = (df[d_col] == rules[r_col]) & cond
    return df.join(rules, cond, how)


def split_at_boundaries(ranges: Sequence[DataFrame], key: str, start: str = "__start_date",
                        end: str = "__end_date") -> DataFrame:
    """The time each key has ranges in, cut wherever one of its ranges begins or ends.

    All of ``ranges`` have ``key``, ``start`` and ``end``.  The pieces of a key do not
    overlap, and what holds on a piece's first day holds on all of it.  So several
    version tables can be resolved once per piece instead of once per fact row.
    """
    edges = [df.select(key, day.alias(start)) for df in ranges
             for day in (F.col(start), F.date_add(end, 1))]
    following = F.lead(start).over(Window.partitionBy(key).orderBy(start))
    return (reduce(DataFrame.unionByName, edges).dropna().distinct()
            .withColumn(end, F.date_sub(following, 1)).filter(F.col(end).isNotNull()))


def versions_to_days(
    versions: DataFrame,
    first_day,
    last_day,
    start: str = "__start_date",
    end: str = "__end_date",
    day: str = "d_date",
) -> DataFrame:
    """One row per version and day of ``[first_day, last_day]`` inside its range.

    Generated with ``sequence`` + ``explode`` per version, clipped to the
    window, so there is no join and no shuffle.
    """
    lo = F.greatest(F.col(start), F.lit(first_day))
    hi = F.least(F.col(end), F.lit(last_day))
    return (
        versions.filter(lo <= hi)
        .withColumn(day, F.explode(F.sequence(lo, hi)))
    )
