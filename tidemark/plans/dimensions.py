"""Dimension models: plain lookups, the calendar, the change-log dimensions
(customer, vendor) and the snapshot-built dimensions (product and the sales
hierarchy from the org chart)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import KEY_DATE, is_flag, parse_date, version_sid
from tidemark.operators.fiscal import expand_periods
from tidemark.operators.scd import (
    open_latest, scd2_from_changelog, scd2_from_snapshots, with_version_keys,
)
from tidemark.operators.temporal import point_in_time_join
from tidemark.plans.reference_sql import CAL_CTES, snapshot_versions_sql, with_ctes
from tidemark.plans.warehouse import Warehouse, model

# --------------------------------------------------------------------------
# Plain dimensions: distinct projections of lookup tables, compared exactly.
# --------------------------------------------------------------------------


@model("dim_area")
def dim_area(wh: Warehouse) -> DataFrame:
    return wh.source("mapping_area_region").select("area_code", "area_name").distinct()


@model("dim_region")
def dim_region(wh: Warehouse) -> DataFrame:
    """Regions with their area and the name the location hierarchy gives their code.

    A code with several names has a row for each; without a hierarchy table, or
    without the code in it, the name is NULL.
    """
    regions = wh.source("mapping_area_region")
    hierarchy = wh.optional_source("location_hierarchy")
    if hierarchy is None:
        regions = regions.withColumn("region_name", F.lit(None).cast("string"))
    else:
        names = hierarchy.select(F.col("hierarchy_code").alias("region_code"),
                                 F.col("hierarchy_name").alias("region_name"))
        regions = regions.join(names, "region_code", "left")
    return regions.select(
        "region_code", "region_name", "region_short_name", "region_full_name", "area_code"
    ).distinct()


DIM_REGION_SQL = """
SELECT DISTINCT m.region_code, h.hierarchy_name AS region_name, m.region_short_name,
       m.region_full_name, m.area_code
FROM mapping_area_region m LEFT JOIN location_hierarchy h ON h.hierarchy_code = m.region_code
"""


@model("dim_channel")
def dim_channel(wh: Warehouse) -> DataFrame:
    return wh.source("channel_master").select(
        "channel_code", "channel_name", "channel_group_code"
    ).distinct()


@model("dim_channel_group")
def dim_channel_group(wh: Warehouse) -> DataFrame:
    return wh.source("channel_master").select(
        "channel_group_code", "channel_group_name"
    ).distinct()


@model("dim_subchannel")
def dim_subchannel(wh: Warehouse) -> DataFrame:
    """Sub-channels renamed; stored sorted by code, trade channel, channel."""
    return (
        wh.source("channel_code_mapping")
        .select(
            "sub_channel_code",
            F.col("sub_channel_description").alias("sub_channel_name"),
            F.col("trade_channel_description").alias("trade_channel_name"),
            F.col("channel").alias("channel_code"),
        )
        .distinct()
        .orderBy("sub_channel_code", "trade_channel_name", "channel_code")
    )


@model("dim_ranking")
def dim_ranking(wh: Warehouse) -> DataFrame:
    return wh.source("customer_ranking").select("ranking_code", "ranking_name").distinct()


@model("dim_sku_group")
def dim_sku_group(wh: Warehouse) -> DataFrame:
    """SKU groups with name, flavour, brand and category, as their own table has them.

    Without such a table they are derived from the products, and the name is the code.
    The flavour is the product description without its leading brand and
    trailing pack size (e.g. "Brisa Passion fruit 330ml" -> "Passion fruit").
    One row per distinct (group, flavour, brand, category) over the products'
    latest export.
    """
    groups = wh.optional_source("sku_group")
    if groups is not None:
        return groups.select("sku_group_code", "sku_group_name", "flavor", "brand",
                             "category").distinct()
    sku = wh.source("sku_master")
    latest_day = sku.groupBy("sku_code").agg(F.max("__export_date").alias("__export_date"))
    latest = sku.join(latest_day, ["sku_code", "__export_date"], "left_semi")
    desc = F.trim(F.col("sku_description"))
    no_brand = F.when(
        F.col("sku_category").isNotNull() & desc.startswith(F.col("sku_category")),
        F.expr("substring(trim(sku_description), length(sku_category) + 1)"),
    ).otherwise(desc)
    flavor = F.trim(F.regexp_replace(no_brand, r"\s*[0-9]+(\.[0-9]+)?\s*(ml|l|g|kg)$", ""))
    groups = latest.join(wh.source("sku_category_group"), "sku_category", "left")
    return groups.select(
        F.col("sku_group").alias("sku_group_code"),
        F.col("sku_group").alias("sku_group_name"),
        F.when(flavor != "", flavor).alias("flavor"),
        F.col("sku_category").alias("brand"),
        F.col("sku_category_group").alias("category"),
    ).filter(F.col("sku_group_code").isNotNull()).distinct()


DATE_COLUMNS = ["year", "month", "eomonth", "week", "eoweek", "d_date", "is_last_week"]


@model("dim_date_sol")
def dim_date_sol(wh: Warehouse) -> DataFrame:
    """The calendar table with ``SOL_date``, the day whose master data governs each day.

    In a month's last week that is the freeze day of the week before, looked up in
    the table itself; NULL when the table lacks it.  Without a calendar table, the
    fiscal calendar of the configuration serves.
    """
    stored = wh.optional_source("dim_date")
    if stored is None:
        return wh.calendar().select(*DATE_COLUMNS, "SOL_date")
    frozen = F.col("is_last_week") == 1
    days = stored.distinct().withColumns({
        "_week": F.when(frozen, F.col("week") - 1).otherwise(F.col("week")),
        "_day": F.when(frozen, F.lit(wh.config.freeze_day)).otherwise(F.col("day_week"))})
    governing = stored.select("year", "month", F.col("week").alias("_week"),
                              F.col("day_week").alias("_day"), F.col("d_date").alias("SOL_date"))
    return (days.join(governing, ["year", "month", "_week", "_day"], "left")
            .select(*DATE_COLUMNS, "SOL_date").distinct())


DIM_SKU_GROUP_SQL = """
SELECT DISTINCT sku_group_code, sku_group_name, flavor, brand, category FROM sku_group
"""

DIM_DATE_SOL_SQL = """
SELECT DISTINCT d.year, d.month, d.eomonth, d.week, d.eoweek, d.d_date, d.is_last_week,
       g.d_date AS "SOL_date"
FROM dim_date d LEFT JOIN dim_date g
  ON g.year = d.year AND g.month = d.month
 AND g.week = CASE WHEN d.is_last_week = 1 THEN d.week - 1 ELSE d.week END
 AND g.day_week = CASE WHEN d.is_last_week = 1 THEN 6 ELSE d.day_week END
"""

# --------------------------------------------------------------------------
# Change-log dimensions.
# --------------------------------------------------------------------------


def _entity_rows(wh: Warehouse, role_flag: str) -> F.Column:
    """Primary rows of the configured country for one role, compared exactly."""
    return (
        is_flag("primaryindicator")
        & (F.col("country") == F.lit(wh.config.country))
        & is_flag(role_flag)
    )


@model("customer_versions", shared=True)
def customer_versions(wh: Warehouse) -> DataFrame:
    """Customer versions with the columns later joins need: route, vendor and
    the dimension's own attributes.  Distinct rows; open ends closed."""
    log = wh.source("user_changelog")
    return scd2_from_changelog(
        log,
        _entity_rows(wh, "is_customer"),
        [
            F.col("userid").alias("customer_code"),
            F.col("username").alias("customer_name"),
            F.col("subchannel").alias("sub_channel_code"),
            F.col("ranking").alias("ranking_code"),
            F.col("region").alias("region_code"),
            "country", "street", "suburb", "city",
            F.col("housenumber").alias("house_number"),
            "longitude", "latitude", "isactive",
            parse_date("createdate", KEY_DATE).alias("create_date"),
            parse_date("changedate", KEY_DATE).alias("change_date"),
            "routeid", "vendor_code",
            F.col("__active").alias("__is_active"),
            "__start_date", "__end_date",
        ],
    ).withColumn("customer_code_sid", version_sid("customer_code", "__start_date", "__end_date"))


DIM_CUSTOMER_COLUMNS = [
    "customer_code_sid", "customer_code", "customer_name", "sub_channel_code", "ranking_code",
    "region_code", "country", "street", "suburb", "city", "house_number", "longitude",
    "latitude", "isactive", "create_date", "change_date", "__start_date", "__end_date",
    "__is_active",
]


@model("dim_customer", shared=True)
def dim_customer(wh: Warehouse) -> DataFrame:
    """Type-2 customers; inactive customers stay, ``__is_active`` is the log's flag."""
    return wh.table("customer_versions").select(*DIM_CUSTOMER_COLUMNS).distinct()


@model("dim_vendor", shared=True)
def dim_vendor(wh: Warehouse) -> DataFrame:
    """Type-2 vendors (distributors) from the same change log."""
    log = wh.source("user_changelog")
    versions = scd2_from_changelog(
        log,
        _entity_rows(wh, "is_vendor"),
        [
            F.col("userid").alias("vendor_code"),
            F.col("username").alias("vendor_name"),
            "street", "suburb", "city",
            F.col("region").alias("region_code"),
            "country",
            F.col("keyaccount").alias("key_account"),
            F.col("housenumber").alias("house_number"),
            "category", "longitude", "latitude", "isactive",
            parse_date("createdate", KEY_DATE).alias("create_date"),
            parse_date("changedate", KEY_DATE).alias("change_date"),
            "__start_date", "__end_date",
            F.col("__active").alias("__is_active"),
        ],
    )
    sid = version_sid("vendor_code", "__start_date", "__end_date")
    return versions.select(sid.alias("vendor_code_sid"), *versions.columns)


# --------------------------------------------------------------------------
# Snapshot-built dimensions.
# --------------------------------------------------------------------------

PRODUCT_ATTRS = [
    "product_name", "sku_group_code", "product_brand_name", "product_brand_group_name",
    "packtype", "packsize", "bottle_convert",
]


@model("product_observations", shared=True)
def product_observations(wh: Warehouse) -> DataFrame:
    """One observation per sku_master row and matching category group."""
    sku = wh.source("sku_master")
    groups = wh.source("sku_category_group")
    joined = sku.join(groups, "sku_category", "left")
    return joined.select(
        F.col("sku_code").alias("product_code"),
        F.col("__export_date").alias("d_date"),
        F.col("sku_description").alias("product_name"),
        F.col("sku_group").alias("sku_group_code"),
        F.col("sku_category").alias("product_brand_name"),
        F.col("sku_category_group").alias("product_brand_group_name"),
        F.col("units_of_measure").alias("packtype"),
        F.col("pack_size").alias("packsize"),
        F.col("conversion").alias("bottle_convert"),
    )


@model("dim_product", shared=True)
def dim_product(wh: Warehouse) -> DataFrame:
    """Type-2 products from the daily product master; a version last seen on
    the day before ``as_of`` is left open (ends 2099-12-31)."""
    versions = scd2_from_snapshots(wh.table("product_observations"), "product_code",
                                   PRODUCT_ATTRS)
    versions = open_latest(versions, wh.config.last_export_day)
    keyed = with_version_keys(versions, "product_code", "product_code_sid", wh.config.as_of)
    return keyed.select("product_code_sid", "product_code", *PRODUCT_ATTRS,
                        "__start_date", "__end_date", "__is_active")


@model("org_chart_daily", shared=True)
def org_chart_daily(wh: Warehouse) -> DataFrame:
    """Half-month org-chart rows expanded to the calendar days they govern."""
    return expand_periods(wh.calendar(), wh.source("org_chart"))


def _snapshot_dimension(obs: DataFrame, code: str, attrs: list[str], sid: str,
                        as_of: dt.date) -> DataFrame:
    return keyed_versions(scd2_from_snapshots(obs, code, attrs), code, attrs, sid, as_of)


def keyed_versions(versions: DataFrame, code: str, attrs: list[str], sid: str,
                   as_of: dt.date) -> DataFrame:
    keyed = with_version_keys(versions, code, sid, as_of)
    return keyed.select(sid, code, *attrs, "__start_date", "__end_date", "__is_active")


ASM_ATTRS = ["asm_name"]
TSM_ATTRS = ["tsm_name", "asm_code_sid"]
ROUTE_ATTRS = ["is_active", "channel", "target_new_customer", "region_code"]
REP_ATTRS = ["sr_name", "email_sr", "tsm_code_sid", "route_code_sid"]


def asm_observations(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("asm_code").isNotNull()).select("asm_code", "d_date", *ASM_ATTRS)


@model("dim_asm", shared=True)
def dim_asm(wh: Warehouse) -> DataFrame:
    """Type-2 area managers; a version ends on the last day observed."""
    return _snapshot_dimension(asm_observations(wh.table("org_chart_daily")), "asm_code", ASM_ATTRS,
                               "asm_code_sid", wh.config.as_of)


def tsm_observations(daily: DataFrame, asm: DataFrame) -> DataFrame:
    """Territory managers per day with the version of their area manager."""
    daily = daily.filter(F.col("tsm_code").isNotNull()).select(
        "tsm_code", "tsm_name", "asm_code", "d_date"
    )
    asm = asm.select(
        F.col("asm_code").alias("_asm_code"), "asm_code_sid", "__start_date", "__end_date"
    )
    return point_in_time_join(daily, asm, [("asm_code", "_asm_code")], "d_date").select(
        "tsm_code", "d_date", *TSM_ATTRS)


@model("dim_tsm", shared=True)
def dim_tsm(wh: Warehouse) -> DataFrame:
    """Type-2 territory managers; the area manager's version is an attribute,
    so a new area-manager version starts a new territory-manager version."""
    obs = tsm_observations(wh.table("org_chart_daily"), wh.table("dim_asm"))
    return _snapshot_dimension(obs, "tsm_code", TSM_ATTRS, "tsm_code_sid", wh.config.as_of)


def region_names(wh: Warehouse) -> DataFrame:
    """Region codes by short name."""
    return wh.source("mapping_area_region").select(
        F.col("region_short_name").alias("_short"), F.col("region_code")
    ).distinct()


def route_observations(daily: DataFrame, regions: DataFrame) -> DataFrame:
    """Routes per day; ``regions`` are ``region_names``."""
    daily = daily.filter(F.col("route_id").isNotNull())
    return daily.join(regions, daily["region"] == regions["_short"], "left").select(
        F.col("route_id").alias("route_code"),
        "d_date",
        F.col("is_using").alias("is_active"),
        "channel",
        "target_new_customer",
        "region_code",
    )


@model("dim_route", shared=True)
def dim_route(wh: Warehouse) -> DataFrame:
    """Type-2 routes; ``is_active`` is the org chart's in-use text, the region
    is matched on its short name."""
    obs = route_observations(wh.table("org_chart_daily"), region_names(wh))
    return _snapshot_dimension(obs, "route_code", ROUTE_ATTRS, "route_code_sid",
                               wh.config.as_of)


def rep_observations(daily: DataFrame, tsm: DataFrame, route: DataFrame) -> DataFrame:
    """Sales reps per day with the versions of their territory manager and route."""
    daily = daily.filter(F.col("sales_rep_code").isNotNull()).select(
        "sales_rep_code", "sales_rep_name", "email", "tsm_code", "route_id_pace", "d_date"
    )
    tsm = tsm.select(
        F.col("tsm_code").alias("_tsm_code"), "tsm_code_sid",
        F.col("__start_date").alias("_ts"), F.col("__end_date").alias("_te"),
    )
    route = route.select(
        F.col("route_code").alias("_route_code"), "route_code_sid",
        F.col("__start_date").alias("_rs"), F.col("__end_date").alias("_re"),
    )
    with_tsm = point_in_time_join(daily, tsm, [("tsm_code", "_tsm_code")], "d_date",
                                  "_ts", "_te")
    with_route = point_in_time_join(with_tsm, route, [("route_id_pace", "_route_code")],
                                    "d_date", "_rs", "_re")
    return with_route.select(
        F.col("sales_rep_code").alias("sr_code"),
        "d_date",
        F.col("sales_rep_name").alias("sr_name"),
        F.col("email").alias("email_sr"),
        "tsm_code_sid",
        "route_code_sid",
    )


@model("dim_sales_rep", shared=True)
def dim_sales_rep(wh: Warehouse) -> DataFrame:
    """Type-2 sales reps tracking name, email, territory-manager version and
    route version (matched on the visit-plan route id)."""
    obs = rep_observations(wh.table("org_chart_daily"), wh.table("dim_tsm"), wh.table("dim_route"))
    return _snapshot_dimension(obs, "sr_code", REP_ATTRS, "sr_code_sid", wh.config.as_of)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw exports) stating what these return.
# --------------------------------------------------------------------------

DIM_AREA_SQL = "SELECT DISTINCT area_code, area_name FROM mapping_area_region"

DIM_CHANNEL_SQL = (
    "SELECT DISTINCT channel_code, channel_name, channel_group_code FROM channel_master"
)

DIM_CHANNEL_GROUP_SQL = "SELECT DISTINCT channel_group_code, channel_group_name FROM channel_master"

DIM_SUBCHANNEL_SQL = """
SELECT DISTINCT sub_channel_code, sub_channel_description AS sub_channel_name,
       trade_channel_description AS trade_channel_name, channel AS channel_code
FROM channel_code_mapping
"""

DIM_RANKING_SQL = "SELECT DISTINCT ranking_code, ranking_name FROM customer_ranking"


DIM_CUSTOMER_BODY = """
SELECT DISTINCT
  userid || '|' || strftime(__start_date, '%Y%m%d') || '|'
    || strftime(COALESCE(__end_date, DATE '2099-12-31'), '%Y%m%d') AS customer_code_sid,
  userid AS customer_code, username AS customer_name, subchannel AS sub_channel_code,
  ranking AS ranking_code, region AS region_code, country, street, suburb, city,
  housenumber AS house_number, longitude, latitude, isactive,
  CAST(try_strptime(createdate, '%Y%m%d') AS DATE) AS create_date,
  CAST(try_strptime(changedate, '%Y%m%d') AS DATE) AS change_date,
  __start_date, COALESCE(__end_date, DATE '2099-12-31') AS __end_date,
  __active AS __is_active
FROM user_changelog
WHERE primaryindicator = '1' AND country = 'VN' AND is_customer = '1'
"""

DIM_VENDOR_BODY = """
SELECT DISTINCT
  userid || '|' || strftime(__start_date, '%Y%m%d') || '|'
    || strftime(COALESCE(__end_date, DATE '2099-12-31'), '%Y%m%d') AS vendor_code_sid,
  userid AS vendor_code, username AS vendor_name, street, suburb, city, region AS region_code,
  country, keyaccount AS key_account, housenumber AS house_number, category, longitude,
  latitude, isactive,
  CAST(try_strptime(createdate, '%Y%m%d') AS DATE) AS create_date,
  CAST(try_strptime(changedate, '%Y%m%d') AS DATE) AS change_date,
  __start_date, COALESCE(__end_date, DATE '2099-12-31') AS __end_date,
  __active AS __is_active
FROM user_changelog
WHERE primaryindicator = '1' AND country = 'VN' AND is_vendor = '1'
"""

DIM_CUSTOMER_SQL = DIM_CUSTOMER_BODY
DIM_VENDOR_SQL = DIM_VENDOR_BODY

# Org-chart rows applied to the days of their half-month bucket.
ORG_CHART_DAILY_BODY = """
SELECT c.d_date, o.*
FROM (SELECT DISTINCT * FROM org_chart) o
JOIN calendar c
  ON o.year = c.year AND o.month = c.month
 AND o.week = CASE WHEN c.n_weeks = 4 THEN CASE WHEN c.week <= 2 THEN 1 ELSE 3 END
                   WHEN c.n_weeks = 5 THEN CASE WHEN c.week <= 3 THEN 1 ELSE 4 END
                   ELSE 1 END
"""

ORG_CHART_DAILY_SQL = with_ctes(CAL_CTES, f"SELECT * FROM ({ORG_CHART_DAILY_BODY})")

PRODUCT_OBS = """
SELECT s.sku_code AS product_code, s.__export_date AS d_date,
       s.sku_description AS product_name, s.sku_group AS sku_group_code,
       s.sku_category AS product_brand_name, g.sku_category_group AS product_brand_group_name,
       s.units_of_measure AS packtype, s.pack_size AS packsize, s.conversion AS bottle_convert
FROM sku_master s LEFT JOIN sku_category_group g ON s.sku_category = g.sku_category
"""

PRODUCT_ATTRS_SQL = [
    "product_name", "sku_group_code", "product_brand_name", "product_brand_group_name",
    "packtype", "packsize", "bottle_convert",
]

DIM_PRODUCT_BODY = snapshot_versions_sql("product_obs", "product_code", PRODUCT_ATTRS_SQL,
                                         "product_code_sid", open_if_last_seen="2025-06-29")

DIM_PRODUCT_SQL = with_ctes([("product_obs", PRODUCT_OBS)],
                            f"SELECT * FROM ({DIM_PRODUCT_BODY})")

DIM_ASM_BODY = snapshot_versions_sql(
    "(SELECT asm_code, d_date, asm_name FROM org_daily WHERE asm_code IS NOT NULL)",
    "asm_code", ["asm_name"], "asm_code_sid")

TSM_OBS = """
SELECT o.tsm_code, o.d_date, o.tsm_name, a.asm_code_sid
FROM org_daily o
LEFT JOIN dim_asm a ON a.asm_code = o.asm_code AND o.d_date BETWEEN a.__start_date AND a.__end_date
WHERE o.tsm_code IS NOT NULL
"""

DIM_TSM_BODY = snapshot_versions_sql("tsm_obs", "tsm_code", ["tsm_name", "asm_code_sid"],
                                     "tsm_code_sid")

ROUTE_OBS = """
SELECT o.route_id AS route_code, o.d_date, o.is_using AS is_active, o.channel,
       o.target_new_customer, m.region_code
FROM org_daily o
LEFT JOIN (SELECT DISTINCT region_short_name, region_code FROM mapping_area_region) m
  ON m.region_short_name = o.region
WHERE o.route_id IS NOT NULL
"""

DIM_ROUTE_BODY = snapshot_versions_sql(
    "route_obs", "route_code", ["is_active", "channel", "target_new_customer", "region_code"],
    "route_code_sid")

SR_OBS = """
SELECT o.sales_rep_code AS sr_code, o.d_date, o.sales_rep_name AS sr_name, o.email AS email_sr,
       t.tsm_code_sid, r.route_code_sid
FROM org_daily o
LEFT JOIN dim_tsm t ON t.tsm_code = o.tsm_code AND o.d_date BETWEEN t.__start_date AND t.__end_date
LEFT JOIN dim_route r ON r.route_code = o.route_id_pace
                     AND o.d_date BETWEEN r.__start_date AND r.__end_date
WHERE o.sales_rep_code IS NOT NULL
"""

DIM_SALES_REP_BODY = snapshot_versions_sql(
    "sr_obs", "sr_code", ["sr_name", "email_sr", "tsm_code_sid", "route_code_sid"],
    "sr_code_sid")

ORG_CTES = [
    *CAL_CTES,
    ("org_daily", ORG_CHART_DAILY_BODY),
    ("dim_asm", DIM_ASM_BODY),
    ("tsm_obs", TSM_OBS),
    ("dim_tsm", DIM_TSM_BODY),
    ("route_obs", ROUTE_OBS),
    ("dim_route", DIM_ROUTE_BODY),
    ("sr_obs", SR_OBS),
    ("dim_sales_rep", DIM_SALES_REP_BODY),
]

DIM_ASM_SQL = with_ctes(ORG_CTES, "SELECT * FROM dim_asm")
DIM_TSM_SQL = with_ctes(ORG_CTES, "SELECT * FROM dim_tsm")
DIM_ROUTE_SQL = with_ctes(ORG_CTES, "SELECT * FROM dim_route")
DIM_SALES_REP_SQL = with_ctes(ORG_CTES, "SELECT * FROM dim_sales_rep")
