"""Visit plans: the factless plan fact and the serviced customer-days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import day_set, is_flag
from tidemark.plans.bridges import BRIDGE_CTES
from tidemark.plans.reference_sql import with_ctes
from tidemark.plans.warehouse import Warehouse, model

WEEKDAY_FLAGS = [
    "visitmonday", "visittuesday", "visitwednesday", "visitthursday", "visitfriday",
    "visitsaturday", "visitsunday",
]

PLAN_COLUMNS = ["frequency", "starting_week_visit", *WEEKDAY_FLAGS, "active"]


def any_weekday() -> F.Column:
    """At least one of the seven visit flags is '1'."""
    return reduce(lambda a, b: a | b, [is_flag(c) for c in WEEKDAY_FLAGS])


def plan_customer_code(wh: Warehouse) -> F.Column:
    """The customer code of a plan row: the prefix followed by the numeric id."""
    return F.concat(F.lit(wh.config.customer_prefix), F.col("customerid").cast("string"))


def plan_day_sets(wh: Warehouse) -> DataFrame:
    """Plan rows that name at least one weekday.  Rows equal but for their export day are one row
    with the set of these days (``_days``, per ``_block`` of 64 days)."""
    plans = wh.source("visit_plan_append").filter(any_weekday())
    block = F.floor(F.unix_date("__export_date") / 64).cast("int").alias("_block")
    return plans.groupBy(plan_customer_code(wh).alias("customer_code"), "routeid", *PLAN_COLUMNS, block).agg(
        day_set("__export_date").alias("_days"))


LINK_COLUMNS = ["rel_code", "customer_code_sid", "vendor_code_sid", "route_code_sid", "vendor_code", "route_code"]


@model("visit_plan_links", shared=True)
def visit_plan_links(wh: Warehouse) -> DataFrame:
    """Distinct plan rows whose customer has a version on the export day with the same
    route, with the relationship rows valid on their day (wide).

    A relationship row's range lies inside its customer and route versions,
    so matching the customer, the plan's route and the day is enough.  No
    match keeps the plan row with NULL relationship columns.

    Plans meet versions and relationships as sets of days.  Single days are told apart
    last, so that none is shuffled or sorted.
    """
    place = ["customer_code", "routeid"]
    span = F.struct("__start_date", "__end_date")
    versions = wh.table("customer_versions").groupBy(*place).agg(F.collect_set(span).alias("_versions"))
    links = wh.table("bridge_relationship").groupBy("customer_code", F.col("route_code").alias("routeid")).agg(
        F.collect_list(F.struct(*LINK_COLUMNS, "__start_date", "__end_date")).alias("_links"))
    x = plan_day_sets(wh).join(versions.hint("merge"), place).join(links.hint("merge"), place, "left")
    x = x.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63)))).filter(F.getbit("_days", F.col("_bit")) == 1)
    x = x.withColumn("d_date", F.date_from_unix_date(F.col("_block") * 64 + F.col("_bit")))

    def holds(version: F.Column) -> F.Column:
        return F.col("d_date").between(version["__start_date"], version["__end_date"])

    return x.filter(F.exists("_versions", holds)).select(
        *place, *PLAN_COLUMNS, "d_date", F.inline_outer(F.filter("_links", holds))).drop("__start_date", "__end_date")


@model("fact_visit_plan")
def fact_visit_plan(wh: Warehouse) -> DataFrame:
    return wh.table("visit_plan_links").select(
        "d_date", "rel_code", "frequency", "starting_week_visit", "visitfriday",
        "visitsaturday", "visitsunday", "visitmonday", "visittuesday", "visitwednesday",
        "visitthursday", "active",
    )


SERVICE_COLUMNS = [
    "year", "month", "week", "eoweek", "is_last_week", "d_date", "SOL_date", "region_code",
    "ranking_code", "channel_code", "customer_code", "vendor_code", "route_code", "is_service",
]


def serviced_plan_days(wh: Warehouse, links: DataFrame) -> DataFrame:
    """Plan days on which a customer passes every master-data check.

    ``links`` are resolved plan rows (``visit_plan_links`` or a batch of
    them).  Output: the plan day (``plan_date``) with the customer version's
    region, ranking and code, the channel, vendor and route -- distinct.

    The checks depend on the relationship only, so they are made once per relationship
    with the set of its plan days (in blocks of 64 days) and not once per plan day.
    """
    block = F.floor(F.unix_date("d_date") / 64).cast("int").alias("_block")
    plans = links.filter(is_flag("active") & F.col("rel_code").isNotNull()).groupBy(
        "customer_code_sid", "vendor_code_sid", "route_code_sid", block,
    ).agg(day_set("d_date").alias("_days"))
    routes = wh.table("dim_route").filter(F.col("is_active") == F.lit("Yes")).select(
        "route_code_sid", "route_code"
    )
    vendors = wh.table("dim_vendor").select("vendor_code_sid", "vendor_code").distinct()
    customers = wh.table("dim_customer").filter(is_flag("isactive")).select(
        "customer_code_sid", "customer_code", "region_code", "ranking_code", "sub_channel_code"
    ).distinct()
    channels = wh.source("channel_code_mapping").join(
        wh.source("channel_master").select(F.col("channel_code").alias("channel")).distinct(),
        "channel", "left_semi",
    ).select(F.col("sub_channel_code"), F.col("channel").alias("channel_code")).distinct()
    rankings = wh.source("customer_ranking").select("ranking_code").distinct()

    x = plans.join(routes, "route_code_sid", "inner")
    x = x.join(vendors, "vendor_code_sid", "inner")
    x = x.join(customers, "customer_code_sid", "inner")
    x = x.join(channels, "sub_channel_code", "inner")
    x = x.join(rankings, "ranking_code", "left_semi")
    place = ["region_code", "ranking_code", "channel_code", "customer_code", "vendor_code", "route_code"]
    x = x.groupBy(*place, "_block").agg(F.bit_or("_days").alias("_days"))
    x = x.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63)))).filter(F.getbit("_days", F.col("_bit")) == 1)
    return x.select(F.date_from_unix_date(F.col("_block") * 64 + F.col("_bit")).alias("plan_date"), *place)


def expand_to_service_days(wh: Warehouse, plan_days: DataFrame) -> DataFrame:
    """Each of the distinct plan days governs the calendar days whose ``SOL_date`` it is."""
    cal = F.broadcast(wh.calendar().select(
        "year", "month", "week", "eoweek", "is_last_week", "d_date", "SOL_date"
    ))
    x = plan_days.join(cal, plan_days["plan_date"] == cal["SOL_date"], "inner")
    return x.withColumn("is_service", F.lit(1)).select(*SERVICE_COLUMNS)


@model("daily_service_customer", shared=True)
def daily_service_customer(wh: Warehouse) -> DataFrame:
    """Customers in service each day: an active, resolved plan exported on the
    day's governing date and every master-data check passing."""
    return expand_to_service_days(wh, serviced_plan_days(wh, wh.table("visit_plan_links")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw exports) stating what these return.
# --------------------------------------------------------------------------

VALID_PLANS = """
SELECT DISTINCT '00' || CAST(v.customerid AS VARCHAR) AS customer_code, v.routeid, v.frequency,
       v.starting_week_visit, v.visitmonday, v.visittuesday, v.visitwednesday,
       v.visitthursday, v.visitfriday, v.visitsaturday, v.visitsunday, v.active,
       v.__export_date AS d_date
FROM visit_plan_append v
WHERE (v.visitmonday = '1' OR v.visittuesday = '1' OR v.visitwednesday = '1'
       OR v.visitthursday = '1' OR v.visitfriday = '1' OR v.visitsaturday = '1'
       OR v.visitsunday = '1')
  AND EXISTS (
    SELECT 1 FROM user_changelog c
    WHERE c.primaryindicator = '1' AND c.country = 'VN' AND c.is_customer = '1'
      AND c.userid = '00' || CAST(v.customerid AS VARCHAR) AND c.routeid = v.routeid
      AND v.__export_date BETWEEN c.__start_date AND COALESCE(c.__end_date, DATE '2099-12-31'))
"""

FACT_VISIT_PLAN_BODY = """
SELECT p.d_date, m.rel_code, p.frequency, p.starting_week_visit, p.visitfriday,
       p.visitsaturday, p.visitsunday, p.visitmonday, p.visittuesday, p.visitwednesday,
       p.visitthursday, p.active
FROM valid_plans p
LEFT JOIN (
  SELECT r.rel_code, r.__start_date, r.__end_date, dc.customer_code, dc.__start_date AS cs,
         dc.__end_date AS ce, dr.route_code, dr.__start_date AS rs, dr.__end_date AS re
  FROM relationship r
  JOIN (SELECT DISTINCT customer_code_sid, customer_code, __start_date, __end_date
        FROM dim_customer) dc ON dc.customer_code_sid = r.customer_code_sid
  JOIN dim_route dr ON dr.route_code_sid = r.route_code_sid
) m
  ON m.customer_code = p.customer_code AND p.d_date BETWEEN m.cs AND m.ce
 AND m.route_code = p.routeid AND p.d_date BETWEEN m.rs AND m.re
 AND p.d_date BETWEEN m.__start_date AND m.__end_date
"""

DAILY_SERVICE_CUSTOMER_BODY = """
SELECT DISTINCT c.year, c.month, c.week, c.eoweek, c.is_last_week, c.d_date, c.SOL_date,
       dc.region_code, dc.ranking_code, ccm.channel AS channel_code, dc.customer_code,
       dv.vendor_code, dr.route_code, 1 AS is_service
FROM calendar_sol c
JOIN fact_visit_plan f ON f.d_date = c.SOL_date AND f.active = '1' AND f.rel_code IS NOT NULL
JOIN relationship r ON r.rel_code = f.rel_code
JOIN dim_route dr ON dr.route_code_sid = r.route_code_sid AND dr.is_active = 'Yes'
JOIN dim_vendor dv ON dv.vendor_code_sid = r.vendor_code_sid
JOIN dim_customer dc ON dc.customer_code_sid = r.customer_code_sid AND dc.isactive = '1'
JOIN channel_code_mapping ccm ON ccm.sub_channel_code = dc.sub_channel_code
JOIN (SELECT DISTINCT channel_code FROM channel_master) cm ON cm.channel_code = ccm.channel
JOIN (SELECT DISTINCT ranking_code FROM customer_ranking) rk ON rk.ranking_code = dc.ranking_code
"""

VISIT_CTES = [
    *BRIDGE_CTES,
    ("valid_plans", VALID_PLANS),
    ("fact_visit_plan", FACT_VISIT_PLAN_BODY),
    ("daily_service_customer", DAILY_SERVICE_CUSTOMER_BODY),
]

FACT_VISIT_PLAN_SQL = with_ctes(VISIT_CTES, "SELECT * FROM fact_visit_plan")
DAILY_SERVICE_CUSTOMER_SQL = with_ctes(VISIT_CTES, "SELECT * FROM daily_service_customer")
