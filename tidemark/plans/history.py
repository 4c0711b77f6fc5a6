"""Analyses of version history: name changes, product change events, point-in-
time and per-day views of customers, compaction, overlaps, tier migrations,
route and distributor coverage, the flattened sales hierarchy."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import code_of_key, to_whole_number
from tidemark.operators.scd import mark_changes, one_per_day
from tidemark.operators.temporal import versions_to_days
from tidemark.plans.bridges import BRIDGE_CTES
from tidemark.plans.dimensions import (
    DIM_CUSTOMER_BODY, DIM_VENDOR_BODY, ORG_CTES, PRODUCT_ATTRS, PRODUCT_OBS,
)
from tidemark.plans.reference_sql import CAL_CTES, with_ctes
from tidemark.plans.warehouse import Warehouse, model

# Default point-in-time date of the customer view.
CUSTOMER_AS_OF = dt.date(2025, 3, 31)

# Bounding box of the country's coordinates: longitude 102..110 E, latitude 8..24 N.
COUNTRY_LONGITUDE = (102.0, 110.0)
COUNTRY_LATITUDE = (8.0, 24.0)


@model("org_name_changes")
def org_name_changes(wh: Warehouse) -> DataFrame:
    """Name changes of area managers, territory managers and sales reps,
    flagged ``reverted`` when a later version of the code has the old name."""
    levels = [
        ("asm", "dim_asm", "asm_code", "asm_name"),
        ("tsm", "dim_tsm", "tsm_code", "tsm_name"),
        ("sr", "dim_sales_rep", "sr_code", "sr_name"),
    ]
    versions = reduce(DataFrame.unionByName, [
        wh.table(t).select(F.lit(lv).alias("level"), F.col(c).alias("code"),
                           F.col("__start_date").alias("start"), F.col(n).alias("name"))
        for lv, t, c, n in levels
    ])
    w = Window.partitionBy("level", "code").orderBy("start")
    changes = (
        versions.withColumn("old_name", F.lag("name").over(w))
        .withColumn("_n", F.row_number().over(w))
        .filter((F.col("_n") > 1) & ~F.col("name").eqNullSafe(F.col("old_name")))
    )
    later = versions.select(
        F.col("level").alias("_l"), F.col("code").alias("_c"),
        F.col("start").alias("_s"), F.col("name").alias("_name"),
    )
    reverted = changes.join(
        later,
        (changes["level"] == later["_l"]) & (changes["code"] == later["_c"])
        & (later["_s"] > changes["start"]) & later["_name"].eqNullSafe(changes["old_name"]),
        "left_semi",
    ).select("level", "code", "start").withColumn("_rev", F.lit(1))
    out = changes.join(reverted, ["level", "code", "start"], "left")
    return out.select(
        "level", "code", F.col("start").alias("change_date"), "old_name",
        F.col("name").alias("new_name"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("int").alias("reverted"),
    )


@model("product_change_events")
def product_change_events(wh: Warehouse) -> DataFrame:
    """Observed days on which a product's attributes differ from its previous
    observed day, with the number of the seven attributes that changed."""
    per_day = one_per_day(wh.table("product_observations"), "product_code", "d_date",
                          PRODUCT_ATTRS)
    marked = mark_changes(per_day, "product_code", "d_date").filter(
        F.col("_prev").isNotNull() & (F.col("_changed") == 1)
    )
    n_changed = reduce(lambda a, b: a + b, [
        (~F.col(f"_attrs.{a}").eqNullSafe(F.col(f"_prev.{a}"))).cast("int")
        for a in PRODUCT_ATTRS
    ])
    return marked.select(
        "product_code", F.col("d_date").alias("change_date"),
        F.col("_prev_day").alias("previous_date"), n_changed.cast("int").alias("n_changed"),
    )


@model("customer_version_as_of")
def customer_version_as_of(wh: Warehouse, as_of: dt.date = CUSTOMER_AS_OF) -> DataFrame:
    """Every customer version valid on ``as_of`` (overlaps give several rows)."""
    d = F.lit(as_of)
    return wh.table("dim_customer").filter(
        (F.col("__start_date") <= d) & (d <= F.col("__end_date"))
    ).select("customer_code", "customer_code_sid", "customer_name", "ranking_code",
             "region_code", "sub_channel_code", "isactive")


@model("customer_daily_state")
def customer_daily_state(wh: Warehouse) -> DataFrame:
    """One row per customer version and calendar day it covers."""
    spec = wh.config.fiscal
    versions = wh.table("dim_customer").select(
        "customer_code", "customer_code_sid", "ranking_code", "region_code",
        "sub_channel_code", "isactive", "__start_date", "__end_date",
    )
    days = versions_to_days(versions, spec.start, spec.end)
    return days.select("d_date", "customer_code", "customer_code_sid", "ranking_code",
                       "region_code", "sub_channel_code", "isactive")


COMPACTION_ATTRS = ["customer_name", "sub_channel_code", "ranking_code", "region_code",
                    "isactive"]


@model("customer_version_compaction")
def customer_version_compaction(wh: Warehouse) -> DataFrame:
    """Customer history as the dimension sees it: consecutive versions with
    equal attributes that touch or overlap merge into one island."""
    v = wh.table("dim_customer").select(
        "customer_code", *COMPACTION_ATTRS, "__start_date", "__end_date"
    ).withColumn("_a", F.struct(*COMPACTION_ATTRS))
    order = [F.col("__start_date"), F.col("__end_date"), F.col("_a")]
    w = Window.partitionBy("customer_code").orderBy(*order)
    runs = v.withColumn(
        "_new_attrs",
        F.when(F.lag("_a").over(w).isNull() | ~F.col("_a").eqNullSafe(F.lag("_a").over(w)), 1)
        .otherwise(0),
    ).withColumn("_attr_run", F.sum("_new_attrs").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    wr = Window.partitionBy("customer_code", "_attr_run").orderBy(*order)
    prev_end = F.max("__end_date").over(wr.rowsBetween(Window.unboundedPreceding, -1))
    islands = runs.withColumn(
        "_new_island",
        F.when(prev_end.isNull() | (F.col("__start_date") > F.date_add(prev_end, 1)), 1)
        .otherwise(0),
    ).withColumn("_island", F.sum("_new_island").over(
        wr.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = islands.groupBy("customer_code", "_attr_run", "_island").agg(
        F.first("_a").alias("_a"),
        F.min("__start_date").alias("__start_date"),
        F.max("__end_date").alias("__end_date"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return out.select("customer_code", *[F.col(f"_a.{a}").alias(a) for a in COMPACTION_ATTRS],
                      "__start_date", "__end_date", "n_versions")


@model("version_overlap_conflicts")
def version_overlap_conflicts(wh: Warehouse) -> DataFrame:
    """Pairs of different versions of one customer or vendor valid on a common day.

    Versions of one code are few (a change log per entity), and the join
    keeps only pairs whose ranges intersect.
    """
    sids = wh.table("dim_customer").select(
        F.lit("customer").alias("kind"), F.col("customer_code").alias("code"),
        F.col("customer_code_sid").alias("sid"), "__start_date", "__end_date",
    ).unionByName(wh.table("dim_vendor").select(
        F.lit("vendor").alias("kind"), F.col("vendor_code").alias("code"),
        F.col("vendor_code_sid").alias("sid"), "__start_date", "__end_date",
    )).distinct()
    a = sids.alias("a")
    b = sids.alias("b")
    start = F.greatest(F.col("a.__start_date"), F.col("b.__start_date"))
    end = F.least(F.col("a.__end_date"), F.col("b.__end_date"))
    pairs = a.join(
        b,
        (F.col("a.kind") == F.col("b.kind")) & (F.col("a.code") == F.col("b.code"))
        & (F.col("a.sid") < F.col("b.sid"))
        & (F.col("a.__start_date") <= F.col("b.__end_date"))
        & (F.col("b.__start_date") <= F.col("a.__end_date")),
        "inner",
    ).filter(start <= end)
    return pairs.select(
        F.col("a.kind").alias("kind"), F.col("a.code").alias("code"),
        F.col("a.sid").alias("sid_a"), F.col("b.sid").alias("sid_b"),
        start.alias("overlap_start"), end.alias("overlap_end"),
    )


@model("ranking_migrations")
def ranking_migrations(wh: Warehouse) -> DataFrame:
    """Customers moving between tiers, counted per fiscal month of the new version."""
    v = wh.table("dim_customer").select(
        "customer_code", "ranking_code", "__start_date", "__end_date",
        F.struct(*[F.col(c) for c in wh.table("dim_customer").columns]).alias("_row"),
    ).distinct()
    w = Window.partitionBy("customer_code").orderBy("__start_date", "__end_date", "_row")
    moves = (
        v.withColumn("from_ranking", F.lag("ranking_code").over(w))
        .withColumn("_n", F.row_number().over(w))
        .filter((F.col("_n") > 1) & ~F.col("ranking_code").eqNullSafe(F.col("from_ranking")))
    )
    cal = F.broadcast(wh.calendar().select("d_date", "year", "month"))
    dated = moves.join(cal, moves["__start_date"] == cal["d_date"], "inner")
    return dated.groupBy("year", "month", "from_ranking",
                         F.col("ranking_code").alias("to_ranking")).agg(
        F.count_distinct("customer_code").alias("n_customers"))


@model("route_customer_counts_daily")
def route_customer_counts_daily(wh: Warehouse) -> DataFrame:
    """Distinct customers assigned to each route on each calendar day."""
    spec = wh.config.fiscal
    bridge = wh.table("bridge_customer_route").select(
        "customer_code", "route_code", "__start_date", "__end_date"
    ).distinct()
    days = versions_to_days(bridge, spec.start, spec.end)
    pairs = days.select("d_date", "route_code", "customer_code").distinct()
    return pairs.groupBy("d_date", "route_code").agg(F.count(F.lit(1)).alias("n_customers"))


@model("sales_rep_daily_hierarchy")
def sales_rep_daily_hierarchy(wh: Warehouse) -> DataFrame:
    """Each rep's route, territory manager and area manager on each day."""
    spec = wh.config.fiscal
    reps = versions_to_days(wh.table("dim_sales_rep"), spec.start, spec.end)
    routes = wh.table("dim_route").select("route_code_sid", "route_code")
    tsm = wh.table("dim_tsm").select("tsm_code_sid", "tsm_code", "tsm_name", "asm_code_sid")
    asm = wh.table("dim_asm").select("asm_code_sid", "asm_code", "asm_name")
    x = reps.join(routes, "route_code_sid", "left")
    x = x.join(tsm, "tsm_code_sid", "left")
    x = x.join(asm, "asm_code_sid", "left")
    return x.select("d_date", "sr_code", "sr_name", "route_code", "tsm_code", "tsm_name",
                    "asm_code", "asm_name")


@model("vendor_customer_counts")
def vendor_customer_counts(wh: Warehouse) -> DataFrame:
    """Distinct customers each distributor serves in each fiscal month."""
    months = F.broadcast(wh.calendar().select("year", "month", "month_start", "eomonth")
                         .distinct())
    bridge = wh.table("bridge_customer_vendor").select(
        "customer_code", "vendor_code_sid", "__start_date", "__end_date"
    ).distinct()
    x = bridge.join(months, (bridge["__start_date"] <= months["eomonth"])
                    & (months["month_start"] <= bridge["__end_date"]), "inner")
    return x.groupBy("year", "month", code_of_key("vendor_code_sid").alias("vendor_code")).agg(
        F.count_distinct("customer_code").alias("n_customers"))


@model("customer_location_anomalies")
def customer_location_anomalies(wh: Warehouse) -> DataFrame:
    """Customer versions with missing, zero or out-of-country coordinates."""
    lon, lat = F.col("longitude"), F.col("latitude")
    problem = (
        F.when(lon.isNull() | lat.isNull(), "missing")
        .when((lon == 0) & (lat == 0), "zero")
        .when(~lon.between(*COUNTRY_LONGITUDE) | ~lat.between(*COUNTRY_LATITUDE), "outside")
    )
    rows = wh.table("dim_customer").select(
        "customer_code_sid", "customer_code", "longitude", "latitude", problem.alias("problem")
    )
    return rows.filter(F.col("problem").isNotNull())


@model("new_customer_vs_target")
def new_customer_vs_target(wh: Warehouse) -> DataFrame:
    """New customers won per route and fiscal month against the route's target."""
    versions = wh.table("customer_versions").select("customer_code", "routeid", "__start_date")
    first = versions.groupBy("customer_code").agg(F.min("__start_date").alias("_first"))
    firsts = versions.join(first, (versions["customer_code"] == first["customer_code"])
                           & (versions["__start_date"] == first["_first"]), "left_semi")
    cal = F.broadcast(wh.calendar().select("d_date", "year", "month"))
    new = firsts.join(cal, firsts["__start_date"] == cal["d_date"], "inner").groupBy(
        "year", "month", F.col("routeid").alias("route_code")
    ).agg(F.count_distinct("customer_code").alias("n_new"))
    month_ends = F.broadcast(wh.calendar().select("year", "month", "eomonth").distinct())
    routes = wh.table("dim_route")
    in_force = routes.join(
        month_ends,
        (routes["__start_date"] <= month_ends["eomonth"])
        & (month_ends["eomonth"] <= routes["__end_date"]),
        "inner",
    ).select("year", "month", "route_code",
             to_whole_number("target_new_customer").alias("target"))
    x = in_force.join(new, ["year", "month", "route_code"], "full_outer")
    return x.select("year", "month", "route_code", "target",
                    F.coalesce(F.col("n_new"), F.lit(0)).cast("bigint").alias("n_new"))



# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw exports) stating what these return.
# --------------------------------------------------------------------------

ORG_VERSIONS = """
SELECT 'asm' AS level, asm_code AS code, __start_date AS start, asm_name AS name FROM dim_asm
UNION ALL SELECT 'tsm', tsm_code, __start_date, tsm_name FROM dim_tsm
UNION ALL SELECT 'sr', sr_code, __start_date, sr_name FROM dim_sales_rep
"""

ORG_NAME_CHANGES_SQL = with_ctes(ORG_CTES + [("org_versions", ORG_VERSIONS)], """
SELECT level, code, start AS change_date, old_name, name AS new_name,
       CAST(EXISTS (SELECT 1 FROM org_versions w
                    WHERE w.level = c.level AND w.code = c.code AND w.start > c.start
                      AND w.name IS NOT DISTINCT FROM c.old_name) AS INTEGER) AS reverted
FROM (
  SELECT *, lag(name) OVER (PARTITION BY level, code ORDER BY start) AS old_name,
         row_number() OVER (PARTITION BY level, code ORDER BY start) AS n
  FROM org_versions
) c
WHERE n > 1 AND name IS DISTINCT FROM old_name
""")

_PRODUCT_DAY = ", ".join(f"{a} DESC NULLS LAST" for a in PRODUCT_ATTRS)
_PRODUCT_DIFF = " + ".join(
    f"CAST({a} IS DISTINCT FROM p_{a} AS INTEGER)" for a in PRODUCT_ATTRS)
_PRODUCT_LAGS = ", ".join(
    f"lag({a}) OVER (PARTITION BY product_code ORDER BY d_date) AS p_{a}" for a in PRODUCT_ATTRS)

PRODUCT_CHANGE_EVENTS_SQL = with_ctes([("product_obs", PRODUCT_OBS)], f"""
SELECT product_code, d_date AS change_date, prev_day AS previous_date,
       CAST({_PRODUCT_DIFF} AS INTEGER) AS n_changed
FROM (
  SELECT *, {_PRODUCT_LAGS},
         lag(d_date) OVER (PARTITION BY product_code ORDER BY d_date) AS prev_day
  FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY product_code, d_date ORDER BY {_PRODUCT_DAY}) AS k
      FROM (SELECT DISTINCT * FROM product_obs)
    ) WHERE k = 1
  )
)
WHERE prev_day IS NOT NULL AND {_PRODUCT_DIFF} > 0
""")

CUSTOMER_VERSION_AS_OF_SQL = with_ctes([("dim_customer", DIM_CUSTOMER_BODY)], """
SELECT customer_code, customer_code_sid, customer_name, ranking_code, region_code,
       sub_channel_code, isactive
FROM dim_customer WHERE __start_date <= DATE '2025-03-31' AND DATE '2025-03-31' <= __end_date
""")

CUSTOMER_DAILY_STATE_SQL = with_ctes([*CAL_CTES, ("dim_customer", DIM_CUSTOMER_BODY)], """
SELECT c.d_date, v.customer_code, v.customer_code_sid, v.ranking_code, v.region_code,
       v.sub_channel_code, v.isactive
FROM dim_customer v
JOIN calendar c ON c.d_date BETWEEN v.__start_date AND v.__end_date
""")

VERSION_OVERLAP_CONFLICTS_SQL = with_ctes(
    [("dim_customer", DIM_CUSTOMER_BODY), ("dim_vendor", DIM_VENDOR_BODY),
     ("sids", """
SELECT DISTINCT 'customer' AS kind, customer_code AS code, customer_code_sid AS sid,
       __start_date AS s, __end_date AS e FROM dim_customer
UNION
SELECT DISTINCT 'vendor', vendor_code, vendor_code_sid, __start_date, __end_date FROM dim_vendor
""")], """
SELECT a.kind, a.code, a.sid AS sid_a, b.sid AS sid_b, greatest(a.s, b.s) AS overlap_start,
       least(a.e, b.e) AS overlap_end
FROM sids a JOIN sids b ON a.kind = b.kind AND a.code = b.code AND a.sid < b.sid
WHERE greatest(a.s, b.s) <= least(a.e, b.e)
""")

RANKING_MIGRATIONS_SQL = with_ctes([*CAL_CTES, ("dim_customer", DIM_CUSTOMER_BODY)], """
SELECT c.year, c.month, m.from_ranking, m.ranking_code AS to_ranking,
       count(DISTINCT m.customer_code) AS n_customers
FROM (
  SELECT *, lag(ranking_code) OVER w AS from_ranking, row_number() OVER w AS n
  FROM dim_customer
  WINDOW w AS (PARTITION BY customer_code ORDER BY __start_date, __end_date,
               customer_code_sid NULLS FIRST, customer_name NULLS FIRST,
               sub_channel_code NULLS FIRST, ranking_code NULLS FIRST, region_code NULLS FIRST,
               country NULLS FIRST, street NULLS FIRST, suburb NULLS FIRST, city NULLS FIRST,
               house_number NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST,
               isactive NULLS FIRST, create_date NULLS FIRST, change_date NULLS FIRST)
) m
JOIN calendar c ON c.d_date = m.__start_date
WHERE m.n > 1 AND m.ranking_code IS DISTINCT FROM m.from_ranking
GROUP BY ALL
""")

ROUTE_CUSTOMER_COUNTS_DAILY_SQL = with_ctes(BRIDGE_CTES, """
SELECT c.d_date, r.route_code, count(DISTINCT split_part(b.customer_code_sid, '|', 1))
       AS n_customers
FROM relationship_customer_route b
JOIN dim_route r ON r.route_code_sid = b.route_code_sid
JOIN calendar c ON c.d_date BETWEEN b.__start_date AND b.__end_date
GROUP BY c.d_date, r.route_code
""")

SALES_REP_DAILY_HIERARCHY_SQL = with_ctes(ORG_CTES, """
SELECT c.d_date, s.sr_code, s.sr_name, r.route_code, t.tsm_code, t.tsm_name, a.asm_code,
       a.asm_name
FROM dim_sales_rep s
JOIN calendar c ON c.d_date BETWEEN s.__start_date AND s.__end_date
LEFT JOIN dim_route r ON r.route_code_sid = s.route_code_sid
LEFT JOIN dim_tsm t ON t.tsm_code_sid = s.tsm_code_sid
LEFT JOIN dim_asm a ON a.asm_code_sid = t.asm_code_sid
""")

VENDOR_CUSTOMER_COUNTS_SQL = with_ctes(BRIDGE_CTES, """
SELECT m.year, m.month, split_part(b.vendor_code_sid, '|', 1) AS vendor_code,
       count(DISTINCT split_part(b.customer_code_sid, '|', 1)) AS n_customers
FROM relationship_customer_vendor b
JOIN (SELECT year, month, min(d_date) AS s, max(d_date) AS e FROM calendar GROUP BY ALL) m
  ON b.__start_date <= m.e AND m.s <= b.__end_date
GROUP BY ALL
""")

CUSTOMER_LOCATION_ANOMALIES_SQL = with_ctes([("dim_customer", DIM_CUSTOMER_BODY)], """
SELECT * FROM (
  SELECT customer_code_sid, customer_code, longitude, latitude,
         CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'missing'
              WHEN longitude = 0 AND latitude = 0 THEN 'zero'
              WHEN longitude NOT BETWEEN 102 AND 110 OR latitude NOT BETWEEN 8 AND 24
                THEN 'outside' END AS problem
  FROM dim_customer
) WHERE problem IS NOT NULL
""")

NEW_CUSTOMER_VS_TARGET_SQL = with_ctes(ORG_CTES, """
WITH rows_ AS (
  SELECT userid, routeid, __start_date FROM user_changelog
  WHERE primaryindicator = '1' AND country = 'VN' AND is_customer = '1'),
firsts AS (
  SELECT r.userid, r.routeid, r.__start_date FROM rows_ r
  WHERE r.__start_date = (SELECT min(__start_date) FROM rows_ x WHERE x.userid = r.userid)),
new AS (
  SELECT c.year, c.month, f.routeid AS route_code, count(DISTINCT f.userid) AS n_new
  FROM firsts f JOIN calendar c ON c.d_date = f.__start_date GROUP BY ALL),
ends AS (SELECT DISTINCT year, month, max(d_date) OVER (PARTITION BY year, month) AS eom
         FROM calendar),
tgt AS (
  SELECT e.year, e.month, r.route_code,
         CASE WHEN regexp_full_match(r.target_new_customer, '[+-]?[0-9]{1,18}')
              THEN CAST(r.target_new_customer AS BIGINT) END AS target
  FROM dim_route r JOIN ends e ON e.eom BETWEEN r.__start_date AND r.__end_date)
SELECT COALESCE(t.year, n.year) AS year, COALESCE(t.month, n.month) AS month,
       COALESCE(t.route_code, n.route_code) AS route_code, t.target,
       CAST(COALESCE(n.n_new, 0) AS BIGINT) AS n_new
FROM tgt t FULL OUTER JOIN new n
  ON t.year = n.year AND t.month = n.month AND t.route_code = n.route_code
""")
