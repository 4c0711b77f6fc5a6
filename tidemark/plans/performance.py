"""Customer performance: month-to-date sums, activity, assessment and the dense
daily snapshot.

Rules (all comparisons inclusive):

* A sale counts for the gated measures on day d of its fiscal month when
  ``order_date <= d`` and either d is in the month's last week or the sale
  settled by the end of d's week (``tidemark.operators.cumulative``).
* Active: in service, and the gated MTD quantity of some SKU group reaches
  the lowest quantity condition in force.
* Assessment: a SKU group qualifies when its MTD quantity reaches its own
  minimum; an assessment group passes when its qualifying SKU groups together
  reach the lowest group minimum among them; a segment passes when all its
  groups pass; the tier passes when all its required segments pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import day_bit, day_set
from tidemark.operators.assessment import mix_threshold
from tidemark.operators.cumulative import gated_visible_from, period_to_date, running_totals, steady_spans
from tidemark.operators.snapshot import date_spine
from tidemark.operators.temporal import effective_rule_join, point_in_time_join
from tidemark.plans.dimensions import DIM_PRODUCT_BODY, PRODUCT_OBS
from tidemark.plans.reference_sql import with_ctes
from tidemark.plans.sales import INT_SALES_SETTLED_BODY, LATEST_SALES_LINES_BODY
from tidemark.plans.visits import VISIT_CTES
from tidemark.plans.warehouse import Warehouse, model

MONEY_SUM = "decimal(28,4)"

# What sums are kept by, what decides the rules for a customer, and a row of service.
MONTH = ["customer_code", "year", "month"]
PROFILE = ["region_code", "channel_code", "ranking_code"]
SERVICE_KEY = [
    "year", "month", "week", "d_date", "ranking_code", "channel_code", "region_code",
    "route_code", "customer_code",
]


def with_fiscal_period(wh: Warehouse, df: DataFrame, date: str = "order_date") -> DataFrame:
    """Attach the fiscal month of ``date``; rows outside the calendar drop out."""
    cal = F.broadcast(wh.calendar().select(
        F.col("d_date").alias("_pd"), "year", "month", "week", "eomonth", "last_week_start",
    ))
    return df.join(cal, df[date] == cal["_pd"], "inner").drop("_pd")


def counted_sales(bridged: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Bridged sales for the gated measures: rows equal in (customer, product,
    order, dates, quantity, revenue) count once, so an otherwise equal gift
    and paid line merge.  Rows that differ in a column of ``also`` are kept apart."""
    return bridged.select(
        *also, "customer_code", "product_code_sid", "product_code", "sku_group_code", "order_no",
        "order_date", "settle_date", "quantity", "nsr",
    ).distinct()


@model("gated_sales_events")
def gated_sales_events(wh: Warehouse) -> DataFrame:
    """Counted sales with their fiscal month and first counting day."""
    events = with_fiscal_period(wh, wh.table("bridged_sales").filter("counted"))
    return events.withColumn(
        "visible_from", gated_visible_from("order_date", "settle_date", "last_week_start")
    )


def on_serviced_days(wh: Warehouse, totals: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Running totals on each day their customer is in service, with the day's ``SOL_date``;
    ``days`` (with ``d_date``) limits the days.

    The days of a customer's month meet its totals as one set, and are told apart
    only after the join.
    """
    served = wh.table("daily_service_customer").groupBy(*MONTH).agg(day_set("d_date").alias("_served"))
    calendar = wh.calendar().select("year", "month", "d_date", "SOL_date")
    if days is not None:
        calendar = calendar.join(F.broadcast(days.select("d_date")), "d_date", "left_semi")
    return (totals.join(served.hint("merge"), MONTH).join(F.broadcast(calendar), ["year", "month"])
            .filter(F.col("d_date").between(F.col("valid_from"), F.col("valid_to"))
                    & (F.getbit("_served", day_bit("d_date")) == 1)).drop("_served"))


@model("gated_group_totals", shared=True)
def gated_group_totals(wh: Warehouse) -> DataFrame:
    """Gated MTD sums per customer and SKU group, one row per change with the days it holds."""
    return running_totals(
        wh.table("gated_sales_events"), ["customer_code", "sku_group_code"],
        {"quantity_mtd": ("quantity", "bigint"), "nsr_mtd": ("nsr", MONEY_SUM)}, dealt=True)


@model("service_mtd_by_sku_group", shared=True)
def service_mtd_by_sku_group(wh: Warehouse) -> DataFrame:
    """Gated MTD quantity and revenue per serviced customer-day and SKU group."""
    return on_serviced_days(wh, wh.table("gated_group_totals")).select(
        "d_date", "customer_code", "sku_group_code", "quantity_mtd", "nsr_mtd")


def served_relationships(wh: Warehouse) -> DataFrame:
    """Per customer, month and relationship, the days in service that it governs as a set
    (``_served``).  Days without a relationship have a row with a NULL ``rel_code``."""
    served = wh.table("daily_service_customer").groupBy(*MONTH).agg(day_set("d_date").alias("_days"))
    held = wh.table("bridge_relationship").groupBy(F.col("customer_code").alias("_rc")).agg(
        F.collect_list(F.struct("rel_code", "__start_date", "__end_date")).alias("_held"))
    # Relationships that are equal in all of this stay apart by their place in the list.
    numbered = F.transform("_held", lambda r, n: F.struct(
        r["rel_code"].alias("rel_code"), n.alias("_n"), r["__start_date"].alias("_from"), r["__end_date"].alias("_to")))
    calendar = wh.calendar().select("year", "month", "d_date", "SOL_date")
    x = (served.join(held, F.col("customer_code") == F.col("_rc"), "left").withColumn("_held", numbered)
         .join(F.broadcast(calendar), ["year", "month"]).filter(F.getbit("_days", day_bit("d_date")) == 1))
    governing = F.filter("_held", lambda r: F.col("SOL_date").between(r["_from"], r["_to"]))
    return x.select(*MONTH, "d_date", F.inline_outer(governing)).groupBy(*MONTH, "rel_code", "_n").agg(
        day_set("d_date").alias("_served")).drop("_n")


def product_months(wh: Warehouse) -> DataFrame:
    """Per product, month and version, the days on which it is valid as a set (``_valid``).
    Days without a version have a row with a NULL ``product_code_sid``."""
    versions = wh.table("dim_product").select(
        F.col("product_code").alias("_pc"), "product_code_sid", "__start_date", "__end_date")
    days = versions.select(F.col("_pc").alias("product_code")).distinct().crossJoin(
        F.broadcast(wh.calendar().select("year", "month", "d_date")))
    return point_in_time_join(days, versions, [("product_code", "_pc")], "d_date").groupBy(
        "product_code", "year", "month", "product_code_sid").agg(day_set("d_date").alias("_valid"))


@model("fact_sales_settled_cumulative")
def fact_sales_settled_cumulative(wh: Warehouse) -> DataFrame:
    """Gated MTD per serviced customer-day and product, keyed by the
    relationship valid on the governing date and the product version valid
    on the day.

    Sums, relationships and versions meet as spans and sets of days.  Single days are
    told apart last, so that none is shuffled."""
    totals = running_totals(
        wh.table("gated_sales_events"), ["customer_code", "product_code"],
        {"quantity_cumulative": ("quantity", "bigint"), "nsr_cumulative": ("nsr", MONEY_SUM)}, dealt=True)
    x = totals.join(served_relationships(wh).hint("merge"), MONTH)
    x = x.join(product_months(wh), ["product_code", "year", "month"], "left")
    days = F.col("_served").bitwiseAND(F.coalesce("_valid", F.lit(-1).cast("bigint")))
    return x.withColumn("_days", days).filter("_days != 0").withColumn(
        "cumulative_date", F.explode(F.sequence("valid_from", "valid_to"))
    ).filter(F.getbit("_days", day_bit("cumulative_date")) == 1).select(
        "cumulative_date", "rel_code", "product_code_sid", "quantity_cumulative", "nsr_cumulative")


def rule_lines(wh: Warehouse) -> DataFrame:
    """Distinct assessment rules; ``r_`` columns are what a customer's day must match."""
    return wh.source("assessment_condition_mapping").distinct().select(
        F.col("sales_region_code").alias("r_region"), F.col("channel_code").alias("r_channel"),
        F.col("ranking_code").alias("r_ranking"), "assessment_segment_code",
        "assessment_group_code", "sku_group", "min_qty_ea_mix_bysku", "min_qty_ea_mix",
        F.col("start_date").alias("r_start"), F.col("end_date").alias("r_end"),
    )


def with_rules(wh: Warehouse, placed: DataFrame, day: str) -> DataFrame:
    """Rows with a region, channel and tier, once per assessment rule in force on their
    ``day``; a row without rules stays, with NULL rule columns."""
    return effective_rule_join(
        placed, rule_lines(wh),
        [("region_code", "r_region"), ("channel_code", "r_channel"), ("ranking_code", "r_ranking")],
        day, "r_start", "r_end", how="left")


def group_scores(scored: DataFrame, keys: list[str]) -> DataFrame:
    """How each of ``keys`` does in every assessment group.  ``scored`` has its rules and
    the quantity bought of each rule's SKU group (``quantity_mtd``)."""
    return mix_threshold(
        scored, [*keys, "assessment_segment_code", "assessment_group_code"], "sku_group",
        "quantity_mtd", "min_qty_ea_mix_bysku", "min_qty_ea_mix",
    )


def status_spans(wh: Warehouse, totals: DataFrame, by: list[str]) -> DataFrame:
    """What customers have reached, for each span of days on which it stays the same.

    ``totals`` are running totals per SKU group and ``by`` (a customer's month, and
    what else tells sums apart).  One row per ``by``, region, channel and tier that the
    customer is in service with that month, and span: ``best_qty``, the largest SKU
    group's quantity; ``segments``, the assessment segments passed; ``passed_all``.

    Sums change on a few days a month only, so rules are applied once per change and
    not on every day in service.
    """
    profiles = wh.table("daily_service_customer").select(*MONTH, *PROFILE).distinct()
    rules = rule_lines(wh)
    changes = rules.select(F.col("r_start").alias("valid_from")).union(rules.select(F.date_add("r_end", 1))).distinct()
    cuts = changes.join(F.broadcast(wh.calendar().select(F.col("d_date").alias("valid_from"), "year", "month")), "valid_from")
    spans = steady_spans(totals, [c for c in by if c not in ("year", "month")], cuts)
    held = totals.select(*by, "sku_group_code", "quantity_mtd", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    # One row per span; the master has a dozen SKU groups or so, whose quantities go into a map.
    group_qty = F.when(F.col("sku_group_code").isNotNull(), F.struct("sku_group_code", "quantity_mtd"))
    bought = (spans.join(held, by).filter(F.col("valid_from").between(F.col("_from"), F.col("_to")))
              .groupBy(*by, "valid_from", "valid_to").agg(
                  F.max("quantity_mtd").alias("best_qty"), F.map_from_entries(F.collect_list(group_qty)).alias("_quantities")))
    keys = [*by, *PROFILE, "valid_from", "valid_to", "best_qty"]
    scored = with_rules(wh, profiles.join(bought, MONTH), "valid_from").withColumn(
        "quantity_mtd", F.try_element_at("_quantities", F.col("sku_group")))
    segments = group_scores(scored, keys).groupBy(*keys, F.col("assessment_segment_code").alias("segment")).agg(
        F.min("_passed").alias("_passed"))
    return segments.groupBy(*keys).agg(
        F.collect_set(F.when(F.col("_passed"), F.col("segment"))).alias("segments"),
        F.min("_passed").alias("passed_all"))


def activity_thresholds(wh: Warehouse) -> DataFrame:
    """The lowest quantity condition in force on each calendar day that has one."""
    return effective_rule_join(
        F.broadcast(wh.calendar().select("d_date")), wh.source("qty_condition"), [], "d_date"
    ).groupBy("d_date").agg(F.min("qty_condition").alias("_threshold"))


def with_status(wh: Warehouse, service: DataFrame, status: DataFrame, by: list[str] = MONTH) -> DataFrame:
    """The distinct service rows with the status (``status_spans`` by ``by``) that holds that day; ``is_active`` and
    ``passed_all`` are false, and ``segments`` empty, where the customer has bought nothing.

    Rows that differ in their day alone meet the month's spans as one row with a set of days."""
    of_day = ["d_date", *(c for c in ("week",) if c in service.columns)]
    placed = service.groupBy(*[c for c in service.columns if c not in of_day]).agg(day_set("d_date").alias("_served"))
    keys = [*by, *PROFILE]
    held = status.groupBy(*[F.col(c).alias(f"_{c}") for c in keys]).agg(
        F.collect_list(F.struct("valid_from", "valid_to", "best_qty", "segments", "passed_all")).alias("_spans"))
    same = reduce(lambda a, b: a & b, [placed[c].eqNullSafe(held[f"_{c}"]) for c in keys])
    calendar = wh.calendar().select("year", "month", *of_day)
    x = (placed.join(held.hint("merge"), same, "left").join(F.broadcast(calendar), ["year", "month"])
         .filter(F.getbit("_served", day_bit("d_date")) == 1)
         .withColumn("_now", F.get(F.filter("_spans", lambda s: F.col("d_date").between(s.valid_from, s.valid_to)), F.lit(0))))
    return x.join(F.broadcast(activity_thresholds(wh)), "d_date", "left").select(
        *service.columns,
        F.coalesce(F.col("_now.best_qty") >= F.col("_threshold"), F.lit(False)).alias("is_active"),
        F.coalesce("_now.passed_all", F.lit(False)).alias("passed_all"),
        F.coalesce("_now.segments", F.array().cast("array<string>")).alias("segments"))


@model("service_status", shared=True)
def service_status(wh: Warehouse) -> DataFrame:
    """Each serviced customer-day row with its activity and the segments it passes."""
    service = wh.table("daily_service_customer").select(*SERVICE_KEY)
    return with_status(wh, service, status_spans(wh, wh.table("gated_group_totals"), MONTH))


@model("daily_active_customer", shared=True)
def daily_active_customer(wh: Warehouse) -> DataFrame:
    """Serviced customer-days on which some SKU group's gated MTD quantity
    reaches the lowest quantity condition in force."""
    return wh.table("service_status").filter("is_active").select(
        "d_date", "customer_code", F.lit(1).alias("is_active")).distinct()


@model("daily_achieve_segment", shared=True)
def daily_achieve_segment(wh: Warehouse) -> DataFrame:
    """One row per serviced customer-day row and segment it passes."""
    x = wh.table("service_status").select(*SERVICE_KEY, F.explode("segments").alias("segment_pass"))
    flags = [(F.col("segment_pass") == F.lit(code)).cast("int").alias(f"is_achieve_{code.lower()}")
             for code in wh.config.segment_codes]
    return x.select(*SERVICE_KEY, "segment_pass", F.lit(1).alias("is_pass_segment"), *flags)


@model("daily_achieve_ranking", shared=True)
def daily_achieve_ranking(wh: Warehouse) -> DataFrame:
    """Serviced customer-day rows that pass every segment their tier requires."""
    return wh.table("service_status").filter("passed_all").select(*SERVICE_KEY, F.lit(1).alias("is_pass_ranking"))


@model("ungated_mtd", shared=True)
def ungated_mtd(wh: Warehouse) -> DataFrame:
    """MTD quantity and revenue per customer and day with no settlement gate
    and no service condition; gift lines count, no merging of lines."""
    sales = with_fiscal_period(wh, wh.table("bridged_sales").select(
        "customer_code", "order_date", "quantity", "nsr"
    ))
    return period_to_date(
        sales, ["customer_code"],
        {"mtd_qty": ("quantity", "bigint"), "mtd_nsr": ("nsr", MONEY_SUM)},
        visible_from="order_date",
    ).select("customer_code", "d_date", "mtd_qty", "mtd_nsr")


PERFORMANCE_FLAGS = [
    "is_service_customer", "is_active_customer", "is_achieve_ranking_customer",
    "is_achieve_cor_customer", "is_achieve_reg_customer", "is_achieve_str_customer",
    "is_achieve_edr_customer",
]


def performance_flags(wh: Warehouse, days: DataFrame) -> DataFrame:
    """Sparse (d_date, customer_code) flags of service, activity and assessment on ``days``."""
    flags = {
        "is_service_customer": F.lit(True), "is_active_customer": F.col("is_active"),
        "is_achieve_ranking_customer": F.col("passed_all"),
        **{f"is_achieve_{c.lower()}_customer": F.array_contains("segments", c) for c in ("COR", "REG", "STR", "EDR")},
    }
    return wh.table("service_status").join(F.broadcast(days), "d_date", "left_semi").groupBy("d_date", "customer_code").agg(
        *[F.max(flag).cast("int").alias(name) for name, flag in flags.items()])


def performance_snapshot(wh: Warehouse, first_day=None, last_day=None, month_ends: bool = False) -> DataFrame:
    """The dense snapshot, optionally for the days ``[first_day, last_day]`` or month ends only."""
    past = F.col("d_date") < F.lit(wh.config.as_of)
    cal = wh.calendar().filter(past)
    if first_day is not None:
        cal = cal.filter(F.col("d_date") >= F.lit(first_day))
    if last_day is not None:
        cal = cal.filter(F.col("d_date") <= F.lit(last_day))
    if month_ends:
        cal = cal.filter(F.col("d_date") == F.col("eomonth"))
    cal = cal.select("d_date", "SOL_date")
    customers = wh.table("daily_service_customer").filter(past).select("customer_code").distinct()
    sids = wh.table("dim_customer").select(
        F.col("customer_code").alias("_cc"), "customer_code_sid",
        F.col("__start_date").alias("_cs"), F.col("__end_date").alias("_ce"),
    ).distinct()
    x = point_in_time_join(date_spine(cal, customers), sids, [("customer_code", "_cc")], "SOL_date", "_cs", "_ce")
    # Tables with a row per customer and day are small as files and large in memory, so they are never broadcast.
    key = ["d_date", "customer_code"]
    sums = wh.table("ungated_mtd").join(F.broadcast(cal), "d_date", "left_semi")
    x = x.join(performance_flags(wh, cal).hint("merge"), key, "left").join(sums.hint("merge"), key, "left")
    return x.select(
        "d_date", "SOL_date", "customer_code_sid", "customer_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in PERFORMANCE_FLAGS],
        F.coalesce(F.col("mtd_qty"), F.lit(0)).cast("bigint").alias("mtd_qty"),
        F.coalesce(F.col("mtd_nsr"), F.lit(0)).cast(MONEY_SUM).alias("mtd_nsr"),
    )


@model("month_end_performance", shared=True)
def month_end_performance(wh: Warehouse) -> DataFrame:
    """The rows of ``daily_customer_performance`` on the last day of each fiscal month."""
    return performance_snapshot(wh, month_ends=True)


@model("daily_customer_performance", shared=True)
def daily_customer_performance(wh: Warehouse) -> DataFrame:
    """Dense daily snapshot: every calendar day x every customer ever in
    service, with flags and ungated MTD measures."""
    return performance_snapshot(wh)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw exports) in the plain theta-join form.
# --------------------------------------------------------------------------

BRIDGED_SALES = """
SELECT s.*, split_part(s.rel_customer_vendor_code, '|', 1) AS customer_code
FROM int_sales_settled s
WHERE s.rel_customer_vendor_code IN (SELECT rel_customer_vendor_code
                                     FROM relationship_customer_vendor)
"""

COUNTED_SALES = """
SELECT DISTINCT b.customer_code, b.product_code_sid, p.product_code, p.sku_group_code,
       b.order_no, b.order_date, b.settle_date, b.quantity, b.nsr
FROM bridged_sales b LEFT JOIN dim_product p ON p.product_code_sid = b.product_code_sid
"""

SERVICE_MTD_BODY = """
SELECT d.d_date, d.customer_code, s.sku_group_code,
       CAST(sum(s.quantity) AS BIGINT) AS quantity_mtd,
       CAST(sum(s.nsr) AS DECIMAL(28,4)) AS nsr_mtd
FROM (SELECT DISTINCT d_date, customer_code FROM daily_service_customer) d
JOIN calendar c ON c.d_date = d.d_date
JOIN counted_sales s ON s.customer_code = d.customer_code
JOIN calendar oc ON oc.d_date = s.order_date AND oc.year = c.year AND oc.month = c.month
WHERE s.order_date <= d.d_date AND (c.is_last_week = 1 OR s.settle_date <= c.eoweek)
GROUP BY d.d_date, d.customer_code, s.sku_group_code
"""

FACT_SALES_SETTLED_CUMULATIVE_BODY = """
WITH per_product AS (
  SELECT d.d_date, d.SOL_date, d.customer_code, s.product_code,
         CAST(sum(s.quantity) AS BIGINT) AS quantity_cumulative,
         CAST(sum(s.nsr) AS DECIMAL(28,4)) AS nsr_cumulative
  FROM (SELECT DISTINCT d_date, SOL_date, customer_code FROM daily_service_customer) d
  JOIN calendar c ON c.d_date = d.d_date
  JOIN counted_sales s ON s.customer_code = d.customer_code
  JOIN calendar oc ON oc.d_date = s.order_date AND oc.year = c.year AND oc.month = c.month
  WHERE s.order_date <= d.d_date AND (c.is_last_week = 1 OR s.settle_date <= c.eoweek)
  GROUP BY d.d_date, d.SOL_date, d.customer_code, s.product_code
)
SELECT pp.d_date AS cumulative_date, m.rel_code, p.product_code_sid,
       pp.quantity_cumulative, pp.nsr_cumulative
FROM per_product pp
LEFT JOIN (
  SELECT r.rel_code, r.__start_date, r.__end_date, dc.customer_code,
         dc.__start_date AS cs, dc.__end_date AS ce
  FROM relationship r
  JOIN (SELECT DISTINCT customer_code_sid, customer_code, __start_date, __end_date
        FROM dim_customer) dc ON dc.customer_code_sid = r.customer_code_sid
) m ON m.customer_code = pp.customer_code AND pp.SOL_date BETWEEN m.cs AND m.ce
   AND pp.SOL_date BETWEEN m.__start_date AND m.__end_date
LEFT JOIN dim_product p
  ON p.product_code = pp.product_code AND pp.d_date BETWEEN p.__start_date AND p.__end_date
"""

DAILY_ACTIVE_CUSTOMER_BODY = """
SELECT DISTINCT m.d_date, m.customer_code, 1 AS is_active
FROM service_mtd_by_sku_group m
JOIN (SELECT c.d_date, min(q.qty_condition) AS t
      FROM calendar c JOIN qty_condition q ON c.d_date BETWEEN q.start_date AND q.end_date
      GROUP BY c.d_date) th ON th.d_date = m.d_date
WHERE m.quantity_mtd >= th.t
"""

SVC9 = """
SELECT DISTINCT year, month, week, d_date, ranking_code, channel_code, region_code,
       route_code, customer_code
FROM daily_service_customer
"""

RULE_ROWS = """
SELECT s.*, r.assessment_segment_code AS seg, r.assessment_group_code AS grp, r.sku_group,
       r.min_qty_ea_mix_bysku AS bysku, r.min_qty_ea_mix AS mix, m.quantity_mtd AS q
FROM svc9 s
JOIN (SELECT DISTINCT * FROM assessment_condition_mapping) r
  ON r.sales_region_code = s.region_code AND r.channel_code = s.channel_code
 AND r.ranking_code = s.ranking_code AND s.d_date BETWEEN r.start_date AND r.end_date
LEFT JOIN service_mtd_by_sku_group m
  ON m.d_date = s.d_date AND m.customer_code = s.customer_code AND m.sku_group_code = r.sku_group
"""

K9 = ("year, month, week, d_date, ranking_code, channel_code, region_code, route_code, "
      "customer_code")

DAILY_ACHIEVE_SEGMENT_BODY = f"""
WITH qual AS (SELECT * FROM rule_rows WHERE q >= bysku),
grp_sum AS (
  SELECT {K9}, seg, grp, sum(q) AS total
  FROM (SELECT DISTINCT {K9}, seg, grp, sku_group, q FROM qual)
  GROUP BY {K9}, seg, grp),
grp_thr AS (SELECT {K9}, seg, grp, min(mix) AS thr FROM qual GROUP BY {K9}, seg, grp),
grp_pass AS (
  SELECT a.* FROM grp_sum a
  JOIN grp_thr b USING ({K9}, seg, grp)
  WHERE a.total >= b.thr),
grp_all AS (SELECT DISTINCT {K9}, seg, grp FROM rule_rows),
seg_pass AS (
  SELECT {K9}, seg FROM grp_all g
  GROUP BY {K9}, seg
  HAVING count(DISTINCT grp) = (
    SELECT count(DISTINCT p.grp) FROM grp_pass p
    WHERE p.d_date = g.d_date AND p.customer_code = g.customer_code
      AND p.route_code = g.route_code AND p.region_code = g.region_code
      AND p.channel_code = g.channel_code AND p.ranking_code = g.ranking_code
      AND p.year = g.year AND p.month = g.month AND p.week = g.week AND p.seg = g.seg))
SELECT {K9}, seg AS segment_pass, 1 AS is_pass_segment,
       CAST(seg = 'COR' AS INTEGER) AS is_achieve_cor, CAST(seg = 'REG' AS INTEGER) AS is_achieve_reg,
       CAST(seg = 'STR' AS INTEGER) AS is_achieve_str, CAST(seg = 'EDR' AS INTEGER) AS is_achieve_edr
FROM seg_pass
"""

DAILY_ACHIEVE_RANKING_BODY = f"""
WITH req AS (SELECT DISTINCT {K9}, seg FROM rule_rows),
got AS (
  SELECT r.year, r.month, r.week, r.d_date, r.ranking_code, r.channel_code, r.region_code,
         r.route_code, r.customer_code, count(DISTINCT a.segment_pass) AS n_got
  FROM req r JOIN daily_achieve_segment a
    ON a.year = r.year AND a.month = r.month AND a.week = r.week AND a.d_date = r.d_date
   AND a.ranking_code = r.ranking_code AND a.channel_code = r.channel_code
   AND a.region_code = r.region_code AND a.route_code = r.route_code
   AND a.customer_code = r.customer_code AND a.segment_pass = r.seg
  GROUP BY ALL),
need AS (SELECT {K9}, count(DISTINCT seg) AS n_need FROM req GROUP BY {K9})
SELECT {K9}, 1 AS is_pass_ranking
FROM got JOIN need USING ({K9})
WHERE n_got = n_need
"""

DAILY_CUSTOMER_PERFORMANCE_BODY = """
WITH custs AS (SELECT DISTINCT customer_code FROM daily_service_customer),
spine AS (
  SELECT c.d_date, c.SOL_date, c.year, c.month, u.customer_code
  FROM calendar_sol c CROSS JOIN custs u),
ungated AS (
  SELECT sp.d_date, sp.customer_code, sum(b.quantity) AS q, sum(b.nsr) AS n
  FROM spine sp
  JOIN bridged_sales b ON b.customer_code = sp.customer_code
  JOIN calendar oc ON oc.d_date = b.order_date AND oc.year = sp.year AND oc.month = sp.month
  WHERE b.order_date <= sp.d_date
  GROUP BY sp.d_date, sp.customer_code),
seg AS (
  SELECT d_date, customer_code, max(is_achieve_cor) AS cor, max(is_achieve_reg) AS reg,
         max(is_achieve_str) AS str_, max(is_achieve_edr) AS edr
  FROM daily_achieve_segment GROUP BY d_date, customer_code)
SELECT sp.d_date, sp.SOL_date, dc.customer_code_sid, sp.customer_code,
  CAST(EXISTS (SELECT 1 FROM daily_service_customer x
               WHERE x.d_date = sp.d_date AND x.customer_code = sp.customer_code) AS INTEGER)
    AS is_service_customer,
  CAST(EXISTS (SELECT 1 FROM daily_active_customer x
               WHERE x.d_date = sp.d_date AND x.customer_code = sp.customer_code) AS INTEGER)
    AS is_active_customer,
  CAST(EXISTS (SELECT 1 FROM daily_achieve_ranking x
               WHERE x.d_date = sp.d_date AND x.customer_code = sp.customer_code) AS INTEGER)
    AS is_achieve_ranking_customer,
  COALESCE(seg.cor, 0) AS is_achieve_cor_customer,
  COALESCE(seg.reg, 0) AS is_achieve_reg_customer,
  COALESCE(seg.str_, 0) AS is_achieve_str_customer,
  COALESCE(seg.edr, 0) AS is_achieve_edr_customer,
  CAST(COALESCE(u.q, 0) AS BIGINT) AS mtd_qty,
  CAST(COALESCE(u.n, 0) AS DECIMAL(28,4)) AS mtd_nsr
FROM spine sp
LEFT JOIN (SELECT DISTINCT customer_code, customer_code_sid, __start_date, __end_date
           FROM dim_customer) dc
  ON dc.customer_code = sp.customer_code AND sp.SOL_date BETWEEN dc.__start_date AND dc.__end_date
LEFT JOIN seg ON seg.d_date = sp.d_date AND seg.customer_code = sp.customer_code
LEFT JOIN ungated u ON u.d_date = sp.d_date AND u.customer_code = sp.customer_code
"""

PERFORMANCE_CTES = [
    *VISIT_CTES,
    ("product_obs", PRODUCT_OBS),
    ("dim_product", DIM_PRODUCT_BODY),
    ("latest_sales_lines", LATEST_SALES_LINES_BODY),
    ("int_sales_settled", INT_SALES_SETTLED_BODY),
    ("bridged_sales", BRIDGED_SALES),
    ("counted_sales", COUNTED_SALES),
    ("service_mtd_by_sku_group", SERVICE_MTD_BODY),
    ("daily_active_customer", DAILY_ACTIVE_CUSTOMER_BODY),
    ("svc9", SVC9),
    ("rule_rows", RULE_ROWS),
    ("daily_achieve_segment", DAILY_ACHIEVE_SEGMENT_BODY),
    ("daily_achieve_ranking", DAILY_ACHIEVE_RANKING_BODY),
    ("daily_customer_performance", DAILY_CUSTOMER_PERFORMANCE_BODY),
]

SERVICE_MTD_BY_SKU_GROUP_SQL = with_ctes(PERFORMANCE_CTES,
                                         "SELECT * FROM service_mtd_by_sku_group")
FACT_SALES_SETTLED_CUMULATIVE_SQL = with_ctes(
    PERFORMANCE_CTES, f"SELECT * FROM ({FACT_SALES_SETTLED_CUMULATIVE_BODY})")
DAILY_ACTIVE_CUSTOMER_SQL = with_ctes(PERFORMANCE_CTES, "SELECT * FROM daily_active_customer")
DAILY_ACHIEVE_SEGMENT_SQL = with_ctes(PERFORMANCE_CTES, "SELECT * FROM daily_achieve_segment")
DAILY_ACHIEVE_RANKING_SQL = with_ctes(PERFORMANCE_CTES, "SELECT * FROM daily_achieve_ranking")
DAILY_CUSTOMER_PERFORMANCE_SQL = with_ctes(PERFORMANCE_CTES,
                                           "SELECT * FROM daily_customer_performance")

# The streaming form of the ungated measures ends with the snapshot's
# distinct (day, customer, measures) rows.
UNGATED_MTD_STREAM_SQL = with_ctes(PERFORMANCE_CTES, """
SELECT DISTINCT d_date, customer_code, mtd_qty, mtd_nsr FROM daily_customer_performance""")
