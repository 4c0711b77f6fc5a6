"""Lists and trends for field sales: what customers still lack for their tier, how
their months compare, and whether planned calls lead to orders."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import OPEN_END, SALES_DATE, is_flag, parse_date
from tidemark.operators.cumulative import running_totals, steady_spans
from tidemark.operators.temporal import carried_version_join
from tidemark.plans.performance import (
    MONEY_SUM, MONTH, PROFILE, activity_thresholds, group_scores, on_serviced_days, with_fiscal_period,
    with_rules,
)
from tidemark.plans.sales import LINE_KEY, newest_exports
from tidemark.plans.visits import WEEKDAY_FLAGS
from tidemark.plans.warehouse import Warehouse, model


@model("assessment_gap_list")
def assessment_gap_list(wh: Warehouse) -> DataFrame:
    """What each serviced customer lacks at the end of a week in every assessment group
    of its tier that it does not pass."""
    week_ends = F.broadcast(wh.calendar().filter(F.col("d_date") == F.col("eoweek")).select("d_date"))
    service = (wh.table("daily_service_customer").join(week_ends, "d_date", "left_semi")
               .select("d_date", "customer_code", *PROFILE, "route_code").distinct())
    bought = on_serviced_days(wh, wh.table("gated_group_totals"), week_ends).select(
        "d_date", "customer_code", F.col("sku_group_code").alias("sku_group"), "quantity_mtd")
    scored = with_rules(wh, service, "d_date").join(bought, ["d_date", "customer_code", "sku_group"], "left")
    failed = group_scores(scored, service.columns).filter(
        ~F.col("_passed") & F.col("assessment_group_code").isNotNull())
    reached, target = F.coalesce("_total", F.lit(0)), F.coalesce("_threshold", "_lowest")
    return failed.select(
        "d_date", "region_code", "channel_code", "ranking_code", "route_code", "customer_code",
        F.col("assessment_segment_code").alias("segment_code"),
        F.col("assessment_group_code").alias("group_code"),
        reached.alias("group_qty"), target.alias("target_qty"),
        (target - reached).alias("missing_qty"), F.col("_missing").alias("n_unqualified"))


@model("customer_month_trend")
def customer_month_trend(wh: Warehouse) -> DataFrame:
    """Every customer's month ends in a row: sales against the month before, and whether
    activity was won, kept, regained or lost."""
    month_ends = F.broadcast(wh.calendar().filter(F.col("d_date") == F.col("eomonth"))
                             .select("d_date", "year", "month"))
    months = wh.table("daily_customer_performance").join(month_ends, "d_date").select(
        "year", "month", "customer_code", F.col("is_active_customer").alias("is_active"),
        F.col("is_achieve_ranking_customer").alias("is_ranking"),
        F.col("mtd_qty").alias("qty"), F.col("mtd_nsr").alias("nsr")).distinct()
    history = Window.partitionBy("customer_code").orderBy("year", "month")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = months.withColumns({
        "_n": F.row_number().over(history),
        "_before": F.lag("is_active", 1, 0).over(history),
        "_months_active": F.sum("is_active").over(so_far)})
    last_idle = F.max(F.when(F.col("is_active") == 0, F.col("_n")).otherwise(0)).over(so_far)
    active, before = F.col("is_active") == 1, F.col("_before") == 1
    return x.select(
        "year", "month", "customer_code", "is_active", "is_ranking", "qty", "nsr",
        (F.col("qty") - F.lag("qty").over(history)).alias("qty_change"),
        (F.col("nsr") - F.lag("nsr").over(history)).cast("decimal(28,4)").alias("nsr_change"),
        (F.col("_n") - last_idle).cast("int").alias("active_streak"),
        F.when(active & before, "kept").when(active & (F.col("_months_active") == 1), "won")
        .when(active, "regained").when(before, "lost").otherwise("inactive").alias("status"))


def planned_calls(wh: Warehouse) -> DataFrame:
    """The customers to visit per day and route.  A day without an exported plan follows
    the latest plan before it."""
    plans = wh.table("fact_visit_plan")
    calendar = wh.calendar().select("d_date", "year", "month", "week", "day_week")
    plan_days = plans.select(F.col("d_date").alias("plan_date")).distinct()
    followed = (F.broadcast(calendar).join(plan_days, F.col("plan_date") <= F.col("d_date"))
                .groupBy(*calendar.columns).agg(F.max("plan_date").alias("plan_date")))
    places = wh.table("bridge_relationship").select("rel_code", "route_code", "customer_code").distinct()
    planned = plans.filter(is_flag("active")).withColumnRenamed("d_date", "plan_date")
    due = reduce(lambda a, b: a | b, [(F.col("day_week") == i) & is_flag(flag)
                                      for i, flag in enumerate(WEEKDAY_FLAGS, 1)])
    return (planned.join(F.broadcast(followed), "plan_date").filter(due).join(places, "rel_code")
            .select("year", "month", "week", "d_date", "route_code", "customer_code").distinct())


def order_days(wh: Warehouse) -> DataFrame:
    """The days on which customers ordered something.

    The order date comes first among the columns that decide between exports of one day, so
    the newest one is found without the columns after it."""
    if wh.has("latest_sales_lines"):
        ordered = wh.table("latest_sales_lines").filter(F.col("quantity_sold") > 0)
    else:
        exports = wh.source("sales_data").filter(F.col("quantity_sold") > 0).select(*LINE_KEY, "__export_date", "order_date")
        ordered = newest_exports(exports).withColumn("order_date", parse_date("order_date", SALES_DATE))
    return ordered.select("customer_code", F.col("order_date").alias("d_date")).distinct()


@model("route_call_productivity")
def route_call_productivity(wh: Warehouse) -> DataFrame:
    """Planned calls per route and week, and how many met an order of the same day."""
    orders = order_days(wh).withColumn("_ordered", F.lit(1))
    made = F.count("_ordered")
    return planned_calls(wh).join(orders, ["customer_code", "d_date"], "left").groupBy(
        "year", "month", "week", "route_code").agg(
        F.count(F.lit(1)).alias("n_calls"), made.alias("n_productive"),
        (made / F.count(F.lit(1))).alias("strike_rate"))


@model("rep_call_sheet")
def rep_call_sheet(wh: Warehouse) -> DataFrame:
    """Each rep's calls of a day as known that morning: the customer's last order, and what
    the best SKU group still lacks to make the customer active."""
    reps = wh.table("sales_rep_daily_hierarchy").filter(F.col("route_code").isNotNull()).select(
        "d_date", "route_code", "sr_code").distinct()
    ordered = F.col("d_date")
    next_order = F.lead("d_date").over(Window.partitionBy("customer_code").orderBy("d_date"))
    last_orders = order_days(wh).dropna().select(
        F.col("customer_code").alias("_buyer"), ordered.alias("last_order_date"),
        F.date_add(ordered, 1).alias("_from"), F.coalesce(next_order, F.lit(OPEN_END)).alias("_to"))
    # Orders of the day itself are not known yet.
    known = wh.table("gated_sales_events").withColumn(
        "visible_from", F.greatest("visible_from", F.date_add("order_date", 1)))
    totals = running_totals(known, ["customer_code", "sku_group_code"], {"_qty": ("quantity", "bigint")})
    held = totals.select(*MONTH, "_qty", F.col("valid_from").alias("_first"), F.col("valid_to").alias("_last"))
    best = (steady_spans(totals, ["customer_code"]).join(held, MONTH)
            .filter(F.col("valid_from").between(F.col("_first"), F.col("_last")))
            .groupBy(F.col("customer_code").alias("_client"), "valid_from", "valid_to").agg(F.max("_qty").alias("_best")))
    calls = planned_calls(wh).select("d_date", "route_code", "customer_code")
    x = carried_version_join(calls, last_orders, [("customer_code", "_buyer")], "d_date", "_from", "_to")
    x = carried_version_join(x.select(*calls.columns, "last_order_date"), best, [("customer_code", "_client")],
                             "d_date", "valid_from", "valid_to")
    x = x.join(reps, ["d_date", "route_code"], "left").join(F.broadcast(activity_thresholds(wh)), "d_date", "left")
    reached, target = F.coalesce("_best", F.lit(0)), F.col("_threshold")
    return x.select(
        "d_date", "sr_code", "route_code", "customer_code", "last_order_date", reached.alias("best_qty"),
        target.alias("target_qty"), F.when(target.isNotNull(), F.greatest(target - reached, F.lit(0))).alias("missing_qty"))


def team_members(wh: Warehouse, placed: DataFrame) -> DataFrame:
    """Rows with a ``d_date`` and ``route_code``, once per level of the sales team and code that
    the route belonged to that day (NULL where there is none)."""
    levels = {"sr": "sr_code", "tsm": "tsm_code", "asm": "asm_code"}
    codes = F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("code")) for level, c in levels.items()])
    nobody = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(None).cast("string").alias("code")) for level in levels])
    teams = (wh.table("sales_rep_daily_hierarchy").filter(F.col("route_code").isNotNull())
             .select("d_date", "route_code", F.explode(codes).alias("_member"))
             .groupBy("d_date", "route_code").agg(F.collect_set("_member").alias("_team")))
    return (placed.join(teams, ["d_date", "route_code"], "left")
            .select(*placed.columns, F.inline(F.coalesce("_team", nobody))))


@model("sales_team_scorecard")
def sales_team_scorecard(wh: Warehouse) -> DataFrame:
    """Month-end customers, activity, tiers, new customers and the month's sales of every
    sales rep, territory manager and area manager."""
    per_code = ["year", "month", "level", "code"]
    count = lambda condition: F.max(F.col(condition).cast("long"))
    month_ends = F.broadcast(wh.calendar().filter(F.col("d_date") == F.col("eomonth")).select("d_date", "year", "month"))
    service = wh.table("service_status").drop("year", "month").join(month_ends, "d_date").select(
        "year", "month", "d_date", "route_code", "customer_code", "is_active", "passed_all")
    customers = team_members(wh, service).groupBy(*per_code, "customer_code").agg(
        F.lit(1).cast("long").alias("n_service"), count("is_active").alias("n_active"), count("passed_all").alias("n_ranking"))
    new = team_members(wh, wh.table("new_customer_vs_target").join(month_ends, ["year", "month"]))
    routes = wh.table("bridge_customer_route").select("rel_customer_route_code", "route_code").distinct()
    sold = with_fiscal_period(wh, wh.table("int_sales_settled").join(routes, "rel_customer_route_code")).groupBy(
        "year", "month", F.col("order_date").alias("d_date"), "route_code").agg(
        F.sum("quantity").alias("quantity"), F.sum("nsr").cast(MONEY_SUM).alias("nsr"))
    counted = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        customers.drop("customer_code"), new.select(*per_code, "n_new", "target"),
        team_members(wh, sold).select(*per_code, "quantity", "nsr")])
    total = lambda c, kind="bigint": F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    return counted.groupBy(*per_code).agg(
        total("n_service"), total("n_active"), total("n_ranking"), total("n_new"), F.sum("target").alias("target"),
        total("quantity"), total("nsr", MONEY_SUM))


@model("assessment_rule_replay")
def assessment_rule_replay(wh: Warehouse, old: dt.date = dt.date(2025, 3, 30), new: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Every month end's customers under the assessment rules in force on two days: how many
    pass their tier under each, and how many the change of rules would cost or win it."""
    month_ends = F.broadcast(wh.calendar().filter(F.col("d_date") == F.col("eomonth")).select("d_date"))
    service = (wh.table("daily_service_customer").join(month_ends, "d_date", "left_semi")
               .select("d_date", *PROFILE, "customer_code").distinct())
    replayed = service.withColumn("_rules", F.explode(F.array(F.lit(old), F.lit(new))))
    bought = on_serviced_days(wh, wh.table("gated_group_totals"), month_ends).select(
        "d_date", "customer_code", F.col("sku_group_code").alias("sku_group"), "quantity_mtd")
    scored = with_rules(wh, replayed, "_rules").join(bought, ["d_date", "customer_code", "sku_group"], "left")
    passed = group_scores(scored, replayed.columns).groupBy(*replayed.columns).agg(F.min("_passed").alias("_passed"))
    under = lambda day: F.coalesce(F.max(F.when(F.col("_rules") == F.lit(day), F.col("_passed"))), F.lit(False))
    both = passed.groupBy(*service.columns).agg(under(old).alias("_old"), under(new).alias("_new"))
    before, after = F.col("_old"), F.col("_new")
    return both.groupBy("d_date", *PROFILE).agg(
        F.count(F.lit(1)).alias("n_service"), F.count_if(before).alias("n_old"), F.count_if(after).alias("n_new"),
        F.count_if(before & ~after).alias("n_lost"), F.count_if(~before & after).alias("n_won"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the warehouse tables these read.
# --------------------------------------------------------------------------

CUSTOMER_MONTH_TREND_SQL = """
WITH m AS (
  SELECT DISTINCT c.year, c.month, p.customer_code, is_active_customer AS a,
         is_achieve_ranking_customer AS r, mtd_qty AS q, mtd_nsr AS n
  FROM daily_customer_performance p
  JOIN (SELECT DISTINCT year, month, eomonth FROM fiscal_calendar) c ON c.eomonth = p.d_date)
SELECT x.year, x.month, x.customer_code, x.a AS is_active, x.r AS is_ranking, x.q AS qty, x.n AS nsr,
       x.q - y.q AS qty_change, x.n - y.n AS nsr_change,
       CASE WHEN x.a = 0 THEN 0 ELSE x.month - coalesce((SELECT max(month) FROM m z
         WHERE z.customer_code = x.customer_code AND z.month < x.month AND z.a = 0), 0) END AS active_streak,
       CASE WHEN x.a = 1 AND y.a = 1 THEN 'kept'
            WHEN x.a = 1 AND EXISTS (SELECT 1 FROM m z WHERE z.customer_code = x.customer_code
                                     AND z.month < x.month AND z.a = 1) THEN 'regained'
            WHEN x.a = 1 THEN 'won' WHEN y.a = 1 THEN 'lost' ELSE 'inactive' END AS status
FROM m x LEFT JOIN m y ON y.customer_code = x.customer_code AND y.month = x.month - 1
"""

PLANNED_CALLS = """
WITH cal AS (
  SELECT DISTINCT d_date, year, month, week, day_week,
         (SELECT max(p.d_date) FROM fact_visit_plan p WHERE p.d_date <= c.d_date) AS plan_date
  FROM fiscal_calendar c),
calls AS (
  SELECT DISTINCT c.year, c.month, c.week, c.d_date, split_part(rel_code, '|', 3) AS route_code,
         split_part(rel_code, '|', 1) AS customer_code
  FROM cal c JOIN fact_visit_plan p ON p.d_date = c.plan_date
  WHERE p.active = '1' AND rel_code IS NOT NULL AND '1' = CASE day_week
    WHEN 1 THEN visitmonday WHEN 2 THEN visittuesday WHEN 3 THEN visitwednesday
    WHEN 4 THEN visitthursday WHEN 5 THEN visitfriday WHEN 6 THEN visitsaturday
    ELSE visitsunday END)"""

ROUTE_CALL_PRODUCTIVITY_SQL = PLANNED_CALLS + """
SELECT year, month, week, route_code, count(*) AS n_calls,
       count(*) FILTER (WHERE hit) AS n_productive,
       count(*) FILTER (WHERE hit) / count(*) AS strike_rate
FROM (SELECT *, EXISTS (SELECT 1 FROM latest_sales_lines s WHERE s.customer_code = calls.customer_code
                        AND s.order_date = calls.d_date AND s.quantity_sold > 0) AS hit FROM calls)
GROUP BY ALL
"""

ASSESSMENT_GAP_LIST_SQL = """
WITH svc AS (
  SELECT DISTINCT d_date, region_code, channel_code, ranking_code, route_code, customer_code
  FROM daily_service_customer WHERE d_date = eoweek),
lines AS (
  SELECT svc.*, assessment_segment_code AS segment_code, assessment_group_code AS group_code,
         r.sku_group, r.min_qty_ea_mix AS low, m.quantity_mtd AS q,
         coalesce(m.quantity_mtd >= r.min_qty_ea_mix_bysku, false) AS ok
  FROM svc JOIN assessment_condition_mapping r
    ON r.sales_region_code = svc.region_code AND r.channel_code = svc.channel_code
   AND r.ranking_code = svc.ranking_code AND svc.d_date BETWEEN r.start_date AND r.end_date
  LEFT JOIN service_mtd_by_sku_group m
    ON m.d_date = svc.d_date AND m.customer_code = svc.customer_code AND m.sku_group_code = r.sku_group),
items AS (
  SELECT * EXCLUDE (low, q, ok), bool_or(ok) AS ok, min(low) FILTER (WHERE ok) AS ok_low,
         min(low) AS low, max(q) AS q
  FROM lines GROUP BY ALL),
scores AS (
  SELECT * EXCLUDE (sku_group, ok, ok_low, low, q), coalesce(sum(q) FILTER (WHERE ok), 0) AS group_qty,
         coalesce(min(ok_low), min(low)) AS target_qty, count(*) FILTER (WHERE NOT ok) AS n_unqualified,
         bool_or(ok) AS any_ok
  FROM items GROUP BY ALL)
SELECT * EXCLUDE (any_ok), target_qty - group_qty AS missing_qty
FROM scores WHERE NOT any_ok OR group_qty < target_qty
"""

REP_CALL_SHEET_SQL = PLANNED_CALLS + """,
counted AS (SELECT DISTINCT customer_code, product_code_sid, sku_group_code, order_no, order_date, settle_date, quantity, nsr
            FROM bridged_sales),
bought AS (
  SELECT d.d_date, s.customer_code, s.sku_group_code, sum(s.quantity) AS q
  FROM fiscal_calendar d JOIN counted s ON s.order_date < d.d_date
  JOIN fiscal_calendar o ON o.d_date = s.order_date AND o.year = d.year AND o.month = d.month
  WHERE d.is_last_week = 1 OR s.settle_date <= d.eoweek
  GROUP BY ALL),
sheet AS (
  SELECT c.d_date, h.sr_code, c.route_code, c.customer_code,
         (SELECT max(order_date) FROM latest_sales_lines s WHERE s.customer_code = c.customer_code
            AND s.order_date < c.d_date AND s.quantity_sold > 0) AS last_order_date,
         coalesce((SELECT max(q) FROM bought b WHERE b.customer_code = c.customer_code AND b.d_date = c.d_date), 0) AS best_qty,
         (SELECT min(qty_condition) FROM qty_condition t WHERE c.d_date BETWEEN t.start_date AND t.end_date) AS target_qty
  FROM calls c LEFT JOIN (SELECT DISTINCT d_date, route_code, sr_code FROM sales_rep_daily_hierarchy) h
    ON h.d_date = c.d_date AND h.route_code = c.route_code)
SELECT *, CASE WHEN best_qty >= target_qty THEN 0 ELSE target_qty - best_qty END AS missing_qty FROM sheet
"""

SALES_TEAM_SCORECARD_SQL = """
WITH levels AS (
  SELECT d_date, route_code, 'sr' AS level, sr_code AS code FROM sales_rep_daily_hierarchy
  UNION SELECT d_date, route_code, 'tsm', tsm_code FROM sales_rep_daily_hierarchy
  UNION SELECT d_date, route_code, 'asm', asm_code FROM sales_rep_daily_hierarchy),
ends AS (SELECT DISTINCT year, month, eomonth FROM fiscal_calendar),
names AS (SELECT unnest(['sr', 'tsm', 'asm']) AS level),
service AS (
  SELECT DISTINCT e.year, e.month, n.level, l.code, s.customer_code
  FROM daily_service_customer s JOIN ends e ON e.eomonth = s.d_date CROSS JOIN names n
  LEFT JOIN levels l ON l.d_date = s.d_date AND l.route_code = s.route_code AND l.level = n.level),
tiers AS (
  SELECT DISTINCT e.year, e.month, n.level, l.code, s.customer_code
  FROM daily_achieve_ranking s JOIN ends e ON e.eomonth = s.d_date CROSS JOIN names n
  LEFT JOIN levels l ON l.d_date = s.d_date AND l.route_code = s.route_code AND l.level = n.level),
won AS (
  SELECT w.year, w.month, n.level, l.code, w.n_new, w.target
  FROM new_customer_vs_target w JOIN ends e ON e.year = w.year AND e.month = w.month CROSS JOIN names n
  LEFT JOIN levels l ON l.d_date = e.eomonth AND l.route_code = w.route_code AND l.level = n.level),
sold AS (
  SELECT c.year, c.month, n.level, l.code, s.quantity, s.nsr
  FROM int_sales_settled s JOIN fiscal_calendar c ON c.d_date = s.order_date
  JOIN (SELECT DISTINCT rel_customer_route_code FROM relationship_customer_route) r USING (rel_customer_route_code)
  CROSS JOIN names n LEFT JOIN levels l ON l.d_date = s.order_date AND l.level = n.level
    AND l.route_code = split_part(s.rel_customer_route_code, '|', 2)),
parts AS (
  SELECT year, month, level, code, 1 AS svc, CAST(EXISTS (SELECT 1 FROM daily_active_customer a JOIN ends e ON e.eomonth = a.d_date
           WHERE a.customer_code = service.customer_code AND e.year = service.year AND e.month = service.month) AS INTEGER) AS act,
         0 AS tier, 0 AS n_new, NULL AS target, 0 AS quantity, 0 AS nsr FROM service
  UNION ALL SELECT year, month, level, code, 0, 0, 1, 0, NULL, 0, 0 FROM tiers
  UNION ALL SELECT year, month, level, code, 0, 0, 0, n_new, target, 0, 0 FROM won
  UNION ALL SELECT year, month, level, code, 0, 0, 0, 0, NULL, quantity, nsr FROM sold)
SELECT year, month, level, code, sum(svc) AS n_service, sum(act) AS n_active, sum(tier) AS n_ranking, sum(n_new) AS n_new,
       sum(target) AS target, sum(quantity) AS quantity, sum(nsr) AS nsr
FROM parts GROUP BY ALL
"""

# For the rules of 2025-03-30 and 2025-03-31.
ASSESSMENT_RULE_REPLAY_SQL = """
WITH svc AS (
  SELECT DISTINCT s.d_date, region_code, channel_code, ranking_code, customer_code
  FROM daily_service_customer s JOIN fiscal_calendar c ON c.eomonth = s.d_date),
lines AS (
  SELECT svc.*, r.start_date <= DATE '2025-03-30' AND r.end_date >= DATE '2025-03-30' AS is_old,
         r.start_date <= DATE '2025-03-31' AND r.end_date >= DATE '2025-03-31' AS is_new,
         assessment_segment_code AS segment, assessment_group_code AS grp, r.sku_group, r.min_qty_ea_mix AS low, m.quantity_mtd AS q,
         coalesce(m.quantity_mtd >= r.min_qty_ea_mix_bysku, false) AS ok
  FROM svc JOIN assessment_condition_mapping r
    ON r.sales_region_code = svc.region_code AND r.channel_code = svc.channel_code AND r.ranking_code = svc.ranking_code
  LEFT JOIN service_mtd_by_sku_group m
    ON m.d_date = svc.d_date AND m.customer_code = svc.customer_code AND m.sku_group_code = r.sku_group),
sides AS (SELECT * EXCLUDE (is_old, is_new), 'old' AS side FROM lines WHERE is_old
          UNION ALL SELECT * EXCLUDE (is_old, is_new), 'new' FROM lines WHERE is_new),
items AS (SELECT * EXCLUDE (low, ok), min(low) AS low FROM sides WHERE ok GROUP BY ALL),
scores AS (SELECT * EXCLUDE (sku_group, q, low), sum(q) >= min(low) AS passed FROM items GROUP BY ALL),
wanted AS (SELECT DISTINCT * EXCLUDE (sku_group, q, low, ok) FROM sides),
tiers AS (
  SELECT w.d_date, w.region_code, w.channel_code, w.ranking_code, w.customer_code, w.side, bool_and(coalesce(s.passed, false)) AS passed
  FROM wanted w LEFT JOIN scores s USING (d_date, region_code, channel_code, ranking_code, customer_code, side, segment, grp)
  GROUP BY ALL),
both_sides AS (
  SELECT svc.*, coalesce(o.passed, false) AS o, coalesce(n.passed, false) AS n
  FROM svc LEFT JOIN tiers o ON o.side = 'old' AND o.d_date = svc.d_date AND o.customer_code = svc.customer_code AND o.region_code = svc.region_code
    AND o.channel_code = svc.channel_code AND o.ranking_code = svc.ranking_code
  LEFT JOIN tiers n ON n.side = 'new' AND n.d_date = svc.d_date AND n.customer_code = svc.customer_code AND n.region_code = svc.region_code
    AND n.channel_code = svc.channel_code AND n.ranking_code = svc.ranking_code)
SELECT d_date, region_code, channel_code, ranking_code, count(*) AS n_service, count(*) FILTER (WHERE o) AS n_old,
       count(*) FILTER (WHERE n) AS n_new, count(*) FILTER (WHERE o AND NOT n) AS n_lost, count(*) FILTER (WHERE n AND NOT o) AS n_won
FROM both_sides GROUP BY ALL
"""
