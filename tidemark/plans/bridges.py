"""Temporal bridge tables: the periods in which an active customer version and
its route and/or distributor versions are all valid.

Each bridge is built once in a wide internal form that keeps the business
codes (customer, vendor, route) next to the surrogate keys, so later joins
are plain equi-joins on codes with a range predicate, never string surgery on
keys.  The public tables project the wide form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import BRIDGE_DATE, KEY_DATE, active_flag, composite_key, \
    is_flag, open_ended, version_sid
from tidemark.operators.temporal import temporal_bridge
from tidemark.plans.dimensions import DIM_CUSTOMER_BODY, DIM_VENDOR_BODY, ORG_CTES
from tidemark.plans.reference_sql import with_ctes
from tidemark.plans.warehouse import Warehouse, model


@model("active_customer_links")
def active_customer_links(wh: Warehouse) -> DataFrame:
    """Active customer versions with their route and distributor codes."""
    log = wh.source("user_changelog")
    rows = log.filter(
        is_flag("primaryindicator")
        & (F.col("country") == F.lit(wh.config.country))
        & is_flag("is_customer")
        & is_flag("isactive")
    )
    return rows.select(
        F.col("userid").alias("customer_code"),
        F.col("routeid").alias("c_route"),
        F.col("vendor_code").alias("c_vendor"),
        F.col("__start_date").alias("c_start"),
        open_ended("__end_date").alias("c_end"),
    ).distinct().withColumn("customer_code_sid", version_sid("customer_code", "c_start", "c_end"))


def route_versions(wh: Warehouse) -> DataFrame:
    return wh.table("dim_route").select(
        F.col("route_code"), "route_code_sid",
        F.col("__start_date").alias("r_start"), F.col("__end_date").alias("r_end"),
    )


def vendor_versions(wh: Warehouse) -> DataFrame:
    return wh.table("dim_vendor").select(
        "vendor_code", "vendor_code_sid",
        F.col("__start_date").alias("v_start"), F.col("__end_date").alias("v_end"),
    ).distinct()


@model("bridge_customer_route", shared=True)
def bridge_customer_route(wh: Warehouse) -> DataFrame:
    b = temporal_bridge(
        wh.table("active_customer_links"), route_versions(wh),
        [("c_route", "route_code")], ("c_start", "c_end"), ("r_start", "r_end"),
    )
    return b.select(
        composite_key("customer_code", "route_code",
                      F.date_format("__start_date", KEY_DATE),
                      F.date_format("__end_date", KEY_DATE)).alias("rel_customer_route_code"),
        "customer_code_sid", "route_code_sid", "__start_date", "__end_date",
        active_flag("__end_date", wh.config.as_of).alias("__is_active"),
        "customer_code", "route_code",
    ).distinct()


@model("relationship_customer_route")
def relationship_customer_route(wh: Warehouse) -> DataFrame:
    return wh.table("bridge_customer_route").select(
        "rel_customer_route_code", "customer_code_sid", "route_code_sid",
        "__start_date", "__end_date", "__is_active",
    ).distinct()


@model("bridge_customer_vendor", shared=True)
def bridge_customer_vendor(wh: Warehouse) -> DataFrame:
    b = temporal_bridge(
        wh.table("active_customer_links"), vendor_versions(wh),
        [("c_vendor", "vendor_code")], ("c_start", "c_end"), ("v_start", "v_end"),
    )
    return b.select(
        composite_key("customer_code", "vendor_code",
                      F.date_format("__start_date", KEY_DATE),
                      F.date_format("__end_date", KEY_DATE)).alias("rel_customer_vendor_code"),
        "customer_code_sid", "vendor_code_sid", "__start_date", "__end_date",
        active_flag("__end_date", wh.config.as_of).alias("__is_active"),
        "customer_code", "vendor_code",
    ).distinct()


@model("relationship_customer_vendor")
def relationship_customer_vendor(wh: Warehouse) -> DataFrame:
    return wh.table("bridge_customer_vendor").select(
        "rel_customer_vendor_code", "customer_code_sid", "vendor_code_sid",
        "__start_date", "__end_date", "__is_active",
    ).distinct()


def relationship_periods(links: DataFrame, vendors: DataFrame, routes: DataFrame) -> DataFrame:
    """Customer x distributor x route: the customer-vendor intersection folded
    with the route versions."""
    cv = temporal_bridge(
        links, vendors,
        [("c_vendor", "vendor_code")], ("c_start", "c_end"), ("v_start", "v_end"),
        start="cv_start", end="cv_end",
    ).select("customer_code", "customer_code_sid", "c_route", "vendor_code", "vendor_code_sid",
             "cv_start", "cv_end")
    cvr = temporal_bridge(
        cv, routes, [("c_route", "route_code")],
        ("cv_start", "cv_end"), ("r_start", "r_end"),
    )
    return cvr.select(
        composite_key("customer_code", "vendor_code", "route_code",
                      F.date_format("__start_date", BRIDGE_DATE),
                      F.date_format("__end_date", BRIDGE_DATE)).alias("rel_code"),
        "customer_code_sid", "vendor_code_sid", "route_code_sid", "__start_date", "__end_date",
        "customer_code", "vendor_code", "route_code",
    ).distinct()


@model("bridge_relationship", shared=True)
def bridge_relationship(wh: Warehouse) -> DataFrame:
    """The relationship with the business codes it was built from."""
    periods = relationship_periods(wh.table("active_customer_links"), vendor_versions(wh), route_versions(wh))
    return periods.withColumn("__is_active", active_flag("__end_date", wh.config.as_of))


@model("relationship")
def relationship(wh: Warehouse) -> DataFrame:
    return wh.table("bridge_relationship").select(
        "rel_code", "customer_code_sid", "vendor_code_sid", "route_code_sid",
        "__start_date", "__end_date", "__is_active",
    ).distinct()


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw exports) stating what these return.
# --------------------------------------------------------------------------

ACTIVE_CUSTOMERS = """
SELECT DISTINCT userid, routeid, vendor_code, __start_date AS c_start,
       COALESCE(__end_date, DATE '2099-12-31') AS c_end
FROM user_changelog
WHERE primaryindicator = '1' AND country = 'VN' AND is_customer = '1' AND isactive = '1'
"""

REL_CUSTOMER_ROUTE_BODY = """
SELECT DISTINCT
  c.userid || '|' || r.route_code || '|'
    || strftime(greatest(c.c_start, r.__start_date), '%Y%m%d') || '|'
    || strftime(least(c.c_end, r.__end_date), '%Y%m%d') AS rel_customer_route_code,
  c.userid || '|' || strftime(c.c_start, '%Y%m%d') || '|' || strftime(c.c_end, '%Y%m%d')
    AS customer_code_sid,
  r.route_code_sid,
  greatest(c.c_start, r.__start_date) AS __start_date,
  least(c.c_end, r.__end_date) AS __end_date,
  CAST(least(c.c_end, r.__end_date) >= DATE '2025-06-30' AS INTEGER) AS __is_active
FROM active_customers c
JOIN dim_route r ON r.route_code = c.routeid
 AND greatest(c.c_start, r.__start_date) <= least(c.c_end, r.__end_date)
"""

REL_CUSTOMER_VENDOR_BODY = """
SELECT DISTINCT
  c.userid || '|' || v.vendor_code || '|'
    || strftime(greatest(c.c_start, v.__start_date), '%Y%m%d') || '|'
    || strftime(least(c.c_end, v.__end_date), '%Y%m%d') AS rel_customer_vendor_code,
  c.userid || '|' || strftime(c.c_start, '%Y%m%d') || '|' || strftime(c.c_end, '%Y%m%d')
    AS customer_code_sid,
  v.vendor_code_sid,
  greatest(c.c_start, v.__start_date) AS __start_date,
  least(c.c_end, v.__end_date) AS __end_date,
  CAST(least(c.c_end, v.__end_date) >= DATE '2025-06-30' AS INTEGER) AS __is_active
FROM active_customers c
JOIN dim_vendor v ON v.vendor_code = c.vendor_code
 AND greatest(c.c_start, v.__start_date) <= least(c.c_end, v.__end_date)
"""

RELATIONSHIP_BODY = """
SELECT DISTINCT
  c.userid || '|' || v.vendor_code || '|' || r.route_code || '|'
    || strftime(greatest(c.c_start, v.__start_date, r.__start_date), '%Y-%m-%d') || '|'
    || strftime(least(c.c_end, v.__end_date, r.__end_date), '%Y-%m-%d') AS rel_code,
  c.userid || '|' || strftime(c.c_start, '%Y%m%d') || '|' || strftime(c.c_end, '%Y%m%d')
    AS customer_code_sid,
  v.vendor_code_sid, r.route_code_sid,
  greatest(c.c_start, v.__start_date, r.__start_date) AS __start_date,
  least(c.c_end, v.__end_date, r.__end_date) AS __end_date,
  CAST(least(c.c_end, v.__end_date, r.__end_date) >= DATE '2025-06-30' AS INTEGER)
    AS __is_active
FROM active_customers c
JOIN dim_vendor v ON v.vendor_code = c.vendor_code
JOIN dim_route r ON r.route_code = c.routeid
WHERE greatest(c.c_start, v.__start_date, r.__start_date)
   <= least(c.c_end, v.__end_date, r.__end_date)
"""

BRIDGE_CTES = [
    *ORG_CTES,
    ("dim_customer", DIM_CUSTOMER_BODY),
    ("dim_vendor", DIM_VENDOR_BODY),
    ("active_customers", ACTIVE_CUSTOMERS),
    ("relationship_customer_route", REL_CUSTOMER_ROUTE_BODY),
    ("relationship_customer_vendor", REL_CUSTOMER_VENDOR_BODY),
    ("relationship", RELATIONSHIP_BODY),
]

RELATIONSHIP_CUSTOMER_ROUTE_SQL = with_ctes(BRIDGE_CTES, "SELECT * FROM relationship_customer_route")
RELATIONSHIP_CUSTOMER_VENDOR_SQL = with_ctes(BRIDGE_CTES,
                                             "SELECT * FROM relationship_customer_vendor")
RELATIONSHIP_SQL = with_ctes(BRIDGE_CTES, "SELECT * FROM relationship")
