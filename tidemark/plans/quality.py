"""Data-quality reports on the raw exports: the change log, the visit plans and
the org chart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import KEY_DATE, open_ended, parse_date
from tidemark.operators.fiscal import period_bucket
from tidemark.plans.reference_sql import CAL_CTES, with_ctes
from tidemark.plans.visits import any_weekday, plan_customer_code
from tidemark.plans.warehouse import Warehouse, model
from tidemark.sources.schemas import USER_CHANGELOG


@model("changelog_quality_report")
def changelog_quality_report(wh: Warehouse) -> DataFrame:
    """Overlapping, inverted and multiply open versions and malformed creation
    dates in the change log, counted per user id."""
    log = wh.source("user_changelog").filter(
        (F.col("primaryindicator") == "1") & (F.col("country") == F.lit(wh.config.country))
    ).distinct()
    rows = log.withColumn("_row", F.struct(*[F.col(c) for c in log.columns])) \
        .withColumn("_end", open_ended("__end_date"))
    a = rows.select("userid", "_row", F.col("__start_date").alias("_s"), F.col("_end").alias("_e"))
    b = a.select(F.col("userid").alias("_u"), F.col("_row").alias("_r2"),
                 F.col("_s").alias("_s2"), F.col("_e").alias("_e2"))
    overlapping = a.join(
        b, (a["userid"] == b["_u"]) & ~a["_row"].eqNullSafe(b["_r2"])
        & (F.greatest(a["_s"], b["_s2"]) <= F.least(a["_e"], b["_e2"])), "left_semi")
    overlap = overlapping.groupBy("userid").agg(F.count(F.lit(1)).alias("n_rows")) \
        .withColumn("problem", F.lit("overlap"))
    inverted = rows.filter(F.col("__end_date") < F.col("__start_date")).groupBy("userid").agg(
        F.count(F.lit(1)).alias("n_rows")).withColumn("problem", F.lit("end_before_start"))
    many_open = rows.filter(F.col("__end_date").isNull()).groupBy("userid").agg(
        F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1) \
        .withColumn("problem", F.lit("many_open"))
    bad_create = rows.filter(parse_date("createdate", KEY_DATE).isNull()).groupBy("userid").agg(
        F.count(F.lit(1)).alias("n_rows")).withColumn("problem", F.lit("bad_createdate"))
    parts = [overlap, inverted, many_open, bad_create]
    return reduce(DataFrame.unionByName, [p.select("userid", "problem", "n_rows") for p in parts])


@model("visit_plan_rejections")
def visit_plan_rejections(wh: Warehouse) -> DataFrame:
    """Plan rows the plan fact drops, with the first check each fails."""
    plans = wh.source("visit_plan_append").select(
        "customerid", "routeid", "__export_date", any_weekday().alias("_weekday"),
        plan_customer_code(wh).alias("_code"))
    keys = plans.select("customerid", "routeid", "__export_date", "_code").distinct()
    versions = wh.table("customer_versions").select(
        F.col("customer_code").alias("_c"), F.col("routeid").alias("_r"),
        "__start_date", "__end_date").distinct()
    matched = keys.join(
        versions,
        (keys["_code"] == versions["_c"])
        & (keys["__export_date"] >= versions["__start_date"])
        & (keys["__export_date"] <= versions["__end_date"]),
        "left",
    ).groupBy("customerid", "routeid", "__export_date").agg(
        F.max(F.col("_c").isNotNull().cast("int")).alias("_known"),
        F.max(F.coalesce(F.col("_r") == F.col("routeid"), F.lit(False)).cast("int"))
        .alias("_route_ok"),
    )
    x = plans.join(matched, ["customerid", "routeid", "__export_date"], "left")
    reason = (
        F.when(F.col("_known") != 1, "unknown_customer")
        .when(F.col("_route_ok") != 1, "wrong_route")
        .when(~F.col("_weekday"), "no_weekday")
    )
    return x.withColumn("reason", reason).filter(F.col("reason").isNotNull()).groupBy(
        "customerid", "routeid", "__export_date", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"))


@model("org_chart_unmapped_rows")
def org_chart_unmapped_rows(wh: Warehouse) -> DataFrame:
    """Org-chart rows no day uses, or whose region or visit-plan route is unknown."""
    org = wh.source("org_chart")
    rows = org.distinct()
    buckets = F.broadcast(wh.calendar().select(
        F.col("year").alias("_y"), F.col("month").alias("_m"), period_bucket().alias("_b")
    ).distinct())
    no_day = rows.join(buckets, (rows["year"] == buckets["_y"]) & (rows["month"] == buckets["_m"])
                       & (rows["week"] == buckets["_b"]), "left_anti") \
        .withColumn("problem", F.lit("no_day"))
    regions = wh.source("mapping_area_region").select(
        F.col("region_short_name").alias("_rs")).distinct()
    unknown_region = rows.join(regions, rows["region"] == regions["_rs"], "left_anti") \
        .withColumn("problem", F.lit("unknown_region"))
    routes = org.select(F.col("route_id").alias("_rid")).distinct()
    unknown_pace = rows.join(routes, rows["route_id_pace"] == routes["_rid"], "left_anti") \
        .withColumn("problem", F.lit("unknown_pace_route"))
    return no_day.unionByName(unknown_region).unionByName(unknown_pace)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw exports) stating what these return.
# --------------------------------------------------------------------------

_LOG_COLUMNS = ", ".join(f"a.{c}" for c in USER_CHANGELOG.fieldNames())
_LOG_COLUMNS_B = ", ".join(f"b.{c}" for c in USER_CHANGELOG.fieldNames())

CHANGELOG_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM user_changelog WHERE primaryindicator = '1' AND country = 'VN')
SELECT a.userid, 'overlap' AS problem, count(*) AS n_rows
FROM r a
WHERE EXISTS (
  SELECT 1 FROM r b
  WHERE b.userid = a.userid AND ROW({_LOG_COLUMNS}) IS DISTINCT FROM ROW({_LOG_COLUMNS_B})
    AND greatest(a.__start_date, b.__start_date)
        <= least(COALESCE(a.__end_date, DATE '2099-12-31'),
                 COALESCE(b.__end_date, DATE '2099-12-31')))
GROUP BY a.userid
UNION ALL
SELECT userid, 'end_before_start', count(*) FROM r WHERE __end_date < __start_date GROUP BY userid
UNION ALL
SELECT userid, 'many_open', count(*) FROM r WHERE __end_date IS NULL GROUP BY userid
HAVING count(*) > 1
UNION ALL
SELECT userid, 'bad_createdate', count(*) FROM r
WHERE try_strptime(createdate, '%Y%m%d') IS NULL GROUP BY userid
"""

VISIT_PLAN_REJECTIONS_SQL = """
WITH cv AS (
  SELECT DISTINCT userid, routeid, __start_date AS s,
         COALESCE(__end_date, DATE '2099-12-31') AS e
  FROM user_changelog WHERE primaryindicator = '1' AND country = 'VN' AND is_customer = '1')
SELECT customerid, routeid, __export_date, reason, count(*) AS n_rows FROM (
  SELECT v.customerid, v.routeid, v.__export_date,
    CASE WHEN NOT EXISTS (SELECT 1 FROM cv WHERE cv.userid = '00' || CAST(v.customerid AS VARCHAR)
                            AND v.__export_date BETWEEN cv.s AND cv.e) THEN 'unknown_customer'
         WHEN NOT EXISTS (SELECT 1 FROM cv WHERE cv.userid = '00' || CAST(v.customerid AS VARCHAR)
                            AND v.__export_date BETWEEN cv.s AND cv.e
                            AND cv.routeid = v.routeid) THEN 'wrong_route'
         WHEN NOT (COALESCE(v.visitmonday = '1', FALSE) OR COALESCE(v.visittuesday = '1', FALSE)
                   OR COALESCE(v.visitwednesday = '1', FALSE)
                   OR COALESCE(v.visitthursday = '1', FALSE)
                   OR COALESCE(v.visitfriday = '1', FALSE)
                   OR COALESCE(v.visitsaturday = '1', FALSE)
                   OR COALESCE(v.visitsunday = '1', FALSE)) THEN 'no_weekday'
    END AS reason
  FROM visit_plan_append v)
WHERE reason IS NOT NULL
GROUP BY ALL
"""

ORG_CHART_UNMAPPED_ROWS_SQL = with_ctes(CAL_CTES, """
WITH o AS (SELECT DISTINCT * FROM org_chart),
b AS (SELECT DISTINCT year, month,
             CASE WHEN n_weeks = 4 THEN CASE WHEN week <= 2 THEN 1 ELSE 3 END
                  WHEN n_weeks = 5 THEN CASE WHEN week <= 3 THEN 1 ELSE 4 END
                  ELSE 1 END AS bucket
      FROM calendar)
SELECT o.*, 'no_day' AS problem FROM o
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.year = o.year AND b.month = o.month
                                    AND b.bucket = o.week)
UNION ALL
SELECT o.*, 'unknown_region' FROM o
WHERE o.region IS NULL OR o.region NOT IN (SELECT region_short_name FROM mapping_area_region)
UNION ALL
SELECT o.*, 'unknown_pace_route' FROM o
WHERE o.route_id_pace IS NULL
   OR NOT EXISTS (SELECT 1 FROM org_chart x WHERE x.route_id = o.route_id_pace)
""")
