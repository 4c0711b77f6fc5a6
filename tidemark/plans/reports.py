"""Sales and visit reports over the warehouse facts: coverage, cohorts, prices,
audits, period totals, rollups, lags, approximate dashboards, late lines,
top-k lists, recency, header conflicts and SKU-group pivots.

"Bridged sales" are settled-sales lines covered by a customer-vendor bridge
row; their customer is that bridge row's customer version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import SALES_DATE, is_flag, parse_date
from tidemark.plans.performance import PERFORMANCE_CTES
from tidemark.plans.reference_sql import with_ctes
from tidemark.plans.sales import LINE_KEY
from tidemark.plans.warehouse import Warehouse, model

MONEY_SUM = "decimal(28,4)"

# The twelve SKU groups of the product master that get their own column in
# the monthly mix pivot; any other (or missing) group goes to ``qty_other``.
PIVOT_SKU_GROUPS = [
    "CSD330", "CSD1500", "WTR500", "TEA450", "JCE1000", "ENG250", "SPT500", "MLK180",
    "CFE235", "SNK050", "PRM000", "GFT000",
]

# Sampling rate of the audit sample and its fixed seed.
AUDIT_RATE = 0.01
AUDIT_SEED = 20250630
# Fine buckets of the hash space used to find each stratum's sample boundary.
AUDIT_BUCKETS = 4096
# Size of the distinct-count sketches: 2^14 buckets.
HLL_LG_K = 14


def period_of(wh: Warehouse, df: DataFrame, date: str, how: str = "inner",
              cols=("year", "month")) -> DataFrame:
    """Attach the fiscal period of ``date`` (broadcast calendar lookup)."""
    cal = F.broadcast(wh.calendar().select(F.col("d_date").alias("_pd"), *cols))
    return df.join(cal, df[date] == cal["_pd"], how).drop("_pd")


def bridged_with_version(wh: Warehouse) -> DataFrame:
    """Bridged sales, each once, with the customer version's region and sub-channel.

    Versions can share a bridge code; the one that began last then places its sales.
    """
    version = ["__start_date", "__end_date", "customer_code", "region_code", "sub_channel_code"]
    placed = (wh.table("bridge_customer_vendor").select("rel_customer_vendor_code", "customer_code_sid")
              .join(wh.table("dim_customer").select("customer_code_sid", *version), "customer_code_sid")
              .groupBy("rel_customer_vendor_code").agg(F.max(F.struct(*version)).alias("_v"))
              .select("rel_customer_vendor_code", *[f"_v.{c}" for c in version[2:]]))
    return wh.table("int_sales_settled").join(placed, "rel_customer_vendor_code")


def with_channel(wh: Warehouse, df: DataFrame) -> DataFrame:
    """Attach ``channel_code`` from the sub-channel mapping (every distinct
    pair counts; NULL when the sub-channel is not mapped)."""
    pairs = wh.source("channel_code_mapping").select(
        F.col("sub_channel_code").alias("_sc"), F.col("channel").alias("channel_code")
    ).distinct()
    return df.join(pairs, df["sub_channel_code"] == pairs["_sc"], "left").drop("_sc")


@model("visit_plan_rel_coverage")
def visit_plan_rel_coverage(wh: Warehouse) -> DataFrame:
    """Daily plan rows, those without a relationship and inactive ones."""
    return wh.table("fact_visit_plan").groupBy("d_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("rel_code").isNull().cast("long")).alias("n_unresolved"),
        F.sum((~is_flag("active")).cast("long")).alias("n_inactive"),
    )


@model("customer_first_purchase_cohorts")
def customer_first_purchase_cohorts(wh: Warehouse) -> DataFrame:
    """Customers by fiscal month of first bridged purchase, and how many of
    each cohort buy in each later month."""
    buys = period_of(wh, wh.table("bridged_sales"), "order_date").select(
        "customer_code", "order_date", "year", "month"
    )
    active = buys.select("customer_code", "year", "month").distinct()
    first = buys.groupBy("customer_code").agg(F.min("order_date").alias("_first"))
    cohorts = period_of(wh, first, "_first").select(
        "customer_code", F.col("year").alias("cohort_year"), F.col("month").alias("cohort_month")
    )
    x = active.join(cohorts, "customer_code", "inner").filter(
        (F.col("year") * 100 + F.col("month"))
        >= (F.col("cohort_year") * 100 + F.col("cohort_month"))
    )
    return x.groupBy("cohort_year", "cohort_month", "year", "month").agg(
        F.count(F.lit(1)).alias("n_customers"))


@model("unit_price_by_product_month")
def unit_price_by_product_month(wh: Warehouse) -> DataFrame:
    """Average paid unit net price per product and fiscal month."""
    paid = wh.table("int_sales_settled").filter(
        (F.col("is_gift") == "0") & (F.col("quantity") > 0) & F.col("product_code_sid").isNotNull()
    )
    products = wh.table("dim_product").select("product_code_sid", "product_code")
    x = period_of(wh, paid.join(products, "product_code_sid", "inner"), "order_date")
    agg = x.groupBy("year", "month", "product_code").agg(
        F.sum("quantity").alias("quantity"), F.sum("nsr").cast(MONEY_SUM).alias("nsr"))
    return agg.withColumn("avg_unit_price",
                          (F.col("nsr").cast("double") / F.col("quantity").cast("double")))


@model("sampled_sales_audit")
def sampled_sales_audit(wh: Warehouse, rate: float = AUDIT_RATE,
                        seed: int = AUDIT_SEED) -> DataFrame:
    """Exactly ``ceil(rate * n)`` lines drawn uniformly without replacement
    from each (distributor, fiscal month) stratum of ``n`` lines.

    Each line gets a seeded hash as its random number; the sample is the
    ``k`` lines with the smallest numbers.  To find them without sorting a
    large stratum in one task, numbers are first counted in fine buckets per
    stratum; lines below the boundary bucket are taken whole and only the
    boundary bucket (about n / 4096 lines) is ranked.
    """
    lines = period_of(wh, wh.table("latest_sales_lines"), "order_date")
    stratum = ["vendor_code", "year", "month"]
    u = F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in LINE_KEY])).cast("double") / F.lit(
        float(2 ** 63))
    x = lines.withColumn("_u", u).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * AUDIT_BUCKETS), F.lit(AUDIT_BUCKETS - 1)))
    hist = x.groupBy(*stratum, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*stratum).orderBy("_bucket")
    hist = (
        hist.withColumn("_before", F.coalesce(F.sum("_cnt").over(
            w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*stratum)))
        .withColumn("_k", F.ceil(F.col("_n") * F.lit(rate)))
    )
    boundary = hist.filter((F.col("_before") < F.col("_k"))
                           & (F.col("_before") + F.col("_cnt") >= F.col("_k"))).select(
        *stratum, F.col("_bucket").alias("_b"), (F.col("_k") - F.col("_before")).alias("_need"))
    y = x.join(boundary, stratum, "inner")
    below = y.filter(F.col("_bucket") < F.col("_b"))
    edge = y.filter(F.col("_bucket") == F.col("_b"))
    we = Window.partitionBy(*stratum).orderBy("_u", *LINE_KEY)
    edge = edge.withColumn("_r", F.row_number().over(we)).filter(F.col("_r") <= F.col("_need"))
    cols = ["year", "month", *LINE_KEY, "__export_date", "order_date"]
    return below.select(*cols).unionByName(edge.select(*cols))


def _period_sales(wh: Warehouse, df: DataFrame, keys, period=("year", "month")) -> DataFrame:
    x = period_of(wh, df, "order_date", cols=period)
    return x.groupBy(*period, *keys).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("nsr").cast(MONEY_SUM).alias("nsr"),
        F.count_distinct("order_no").alias("n_orders"),
        F.count_distinct("customer_code").alias("n_customers"),
    )


@model("weekly_sales_by_route")
def weekly_sales_by_route(wh: Warehouse) -> DataFrame:
    """Settled-sales totals per fiscal week and route (customer-route bridged)."""
    bridge = wh.table("bridge_customer_route").select(
        "rel_customer_route_code", "route_code", "customer_code").distinct()
    x = wh.table("int_sales_settled").join(bridge, "rel_customer_route_code", "inner")
    return _period_sales(wh, x, ["route_code"], ("year", "month", "week"))


@model("monthly_sales_by_region_channel")
def monthly_sales_by_region_channel(wh: Warehouse) -> DataFrame:
    """Monthly settled-sales totals by the customer's region and channel."""
    x = with_channel(wh, bridged_with_version(wh))
    return _period_sales(wh, x, ["region_code", "channel_code"])


@model("sales_rollup_area_region")
def sales_rollup_area_region(wh: Warehouse) -> DataFrame:
    """Monthly quantity and revenue by region, by area and overall.

    Sales are first added up per region.  A region listed in two areas counts in both,
    and once overall.
    """
    sums = [F.sum("quantity").alias("quantity"), F.sum("nsr").cast(MONEY_SUM).alias("nsr")]
    regions = period_of(wh, bridged_with_version(wh), "order_date").groupBy("year", "month", "region_code").agg(*sums)
    areas = wh.source("mapping_area_region").select("region_code", "area_code").distinct()
    placed = regions.join(areas, "region_code", "left")
    levels = [
        placed.withColumn("level", F.lit("region")),
        placed.groupBy("year", "month", "area_code").agg(*sums).withColumn("level", F.lit("area")),
        regions.groupBy("year", "month").agg(*sums).withColumn("level", F.lit("all")),
    ]
    columns = ["year", "month", "level", "area_code", "region_code", "quantity", "nsr"]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels).select(*columns)


@model("sales_without_bridge")
def sales_without_bridge(wh: Warehouse) -> DataFrame:
    """Settled-sales lines with no customer-vendor relationship, per order month."""
    x = wh.table("int_sales_settled").filter(F.col("rel_customer_vendor_code").isNull())
    x = period_of(wh, x, "order_date", how="left")
    return x.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity"),
        F.sum("nsr").cast(MONEY_SUM).alias("nsr"), F.count_distinct("order_no").alias("n_orders"))


@model("settlement_lag_by_vendor_month")
def settlement_lag_by_vendor_month(wh: Warehouse) -> DataFrame:
    """Order-to-settlement days per distributor and fiscal month.

    The lower median is read off a per-group histogram of lags (whole days,
    so few distinct values), which keeps a large distributor's group small.
    """
    x = wh.table("latest_sales_lines").filter(
        F.col("order_date").isNotNull() & F.col("settlement_date").isNotNull())
    x = period_of(wh, x, "order_date").withColumn(
        "lag", F.datediff("settlement_date", "order_date"))
    g = ["year", "month", "vendor_code"]
    stats = x.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("lag").cast("double").alias("avg_lag"),
        F.max("lag").cast("int").alias("max_lag"))
    hist = x.groupBy(*g, "lag").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g).orderBy("lag")
    hist = hist.withColumn("_cum", F.sum("_c").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    med = hist.join(stats.select(*g, "n_lines"), g).filter(
        F.col("_cum") >= F.ceil(F.col("n_lines") / 2)).groupBy(*g).agg(
        F.min("lag").cast("int").alias("median_lag"))
    return stats.join(med, g).select(*g, "n_lines", "avg_lag", "median_lag", "max_lag")


@model("buyer_sketches", shared=True)
def buyer_sketches(wh: Warehouse) -> DataFrame:
    """A distinct-count sketch of the buying customers per region and order day.

    Sketches (DataSketches HLL) can be united, so buyers of any period follow from this
    small table without reading sales again.  Small groups are counted exactly, large
    ones with about 0.8% relative error (lgConfigK 14).
    """
    buyers = bridged_with_version(wh).select("order_date", "region_code", "customer_code").distinct()
    return buyers.groupBy("order_date", "region_code").agg(
        F.hll_sketch_agg("customer_code", HLL_LG_K).alias("buyers"))


@model("approx_distinct_buyers_by_region_day")
def approx_distinct_buyers_by_region_day(wh: Warehouse) -> DataFrame:
    """Estimated distinct buying customers per region and order day."""
    return wh.table("buyer_sketches").select(
        "order_date", "region_code", F.hll_sketch_estimate("buyers").cast("double").alias("n_buyers_est"))


def approx_buyers_between(wh: Warehouse, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Estimated distinct buying customers per region from ``first_day`` to ``last_day``."""
    days = wh.table("buyer_sketches").filter(F.col("order_date").between(F.lit(first_day), F.lit(last_day)))
    return days.groupBy("region_code").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("n_buyers_est"))


@model("approx_distinct_buyers_by_region_month")
def approx_distinct_buyers_by_region_month(wh: Warehouse) -> DataFrame:
    """Estimated distinct buying customers per region and fiscal month, from the daily sketches."""
    return period_of(wh, wh.table("buyer_sketches"), "order_date").groupBy("year", "month", "region_code").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("n_buyers_est"))


@model("approx_order_value_quantiles")
def approx_order_value_quantiles(wh: Warehouse) -> DataFrame:
    """Approximate median, p90 and p99 of order value per channel and month
    (Greenwald-Khanna sketches, rank error well under 1%)."""
    x = period_of(wh, with_channel(wh, bridged_with_version(wh)), "order_date")
    orders = x.groupBy("year", "month", "channel_code", "order_no").agg(
        F.sum("nsr").alias("_value"))
    q = F.percentile_approx(F.col("_value").cast("double"), [0.5, 0.9, 0.99], 10000)
    return orders.groupBy("year", "month", "channel_code").agg(q.alias("_q")).select(
        "year", "month", "channel_code", F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


@model("late_sales_lines")
def late_sales_lines(wh: Warehouse) -> DataFrame:
    """Lines first exported after their order's fiscal month had closed."""
    # The latest export of a line, as in ``latest_sales_lines``, and its first come out of one pass.
    newest = F.max(F.struct("__export_date", "order_date"))["order_date"]
    lines = wh.source("sales_data").dropna(subset=LINE_KEY).groupBy(*LINE_KEY).agg(
        F.min("__export_date").alias("first_export_date"), parse_date(newest, SALES_DATE).alias("order_date"))
    x = period_of(wh, lines, "order_date", cols=("year", "month", "eomonth"))
    late = x.filter(F.col("first_export_date") > F.col("eomonth"))
    return late.groupBy("year", "month", "first_export_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity_sold").alias("quantity"))


@model("visit_plan_latest")
def visit_plan_latest(wh: Warehouse) -> DataFrame:
    """Each customer id's plan rows of its latest export day."""
    plans = wh.source("visit_plan_append")
    last = plans.groupBy("customerid").agg(F.max("__export_date").alias("__export_date"))
    return plans.join(last, ["customerid", "__export_date"], "left_semi").distinct()


def _top_k(df: DataFrame, group, key: str, measure: str, k: int) -> DataFrame:
    """Rank ``key`` by ``measure`` descending (ties by key) within each group
    and keep ranks 1..k; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


@model("top_customers_per_region_month")
def top_customers_per_region_month(wh: Warehouse, k: int = 10) -> DataFrame:
    """Top customers by net revenue per region and fiscal month."""
    x = period_of(wh, bridged_with_version(wh), "order_date")
    totals = x.groupBy("year", "month", "region_code", "customer_code").agg(
        F.sum("nsr").cast(MONEY_SUM).alias("nsr"))
    top = _top_k(totals, ["year", "month", "region_code"], "customer_code", "nsr", k)
    return top.select("year", "month", "region_code", F.col("rank").cast("int"),
                      "customer_code", "nsr")


@model("top_skus_per_channel_month")
def top_skus_per_channel_month(wh: Warehouse, k: int = 5) -> DataFrame:
    """Top products by quantity per channel and fiscal month."""
    products = wh.table("dim_product").select("product_code_sid", "product_code")
    x = with_channel(wh, bridged_with_version(wh)).join(products, "product_code_sid", "inner")
    x = period_of(wh, x, "order_date")
    totals = x.groupBy("year", "month", "channel_code", "product_code").agg(
        F.sum("quantity").alias("quantity"))
    top = _top_k(totals, ["year", "month", "channel_code"], "product_code", "quantity", k)
    return top.select("year", "month", "channel_code", F.col("rank").cast("int"),
                      "product_code", "quantity")


@model("customer_recency")
def customer_recency(wh: Warehouse) -> DataFrame:
    """Purchase recency per customer as of the extraction date."""
    as_of = wh.config.as_of
    last_day = wh.config.last_export_day
    window_start = as_of - dt.timedelta(days=28)
    x = wh.table("latest_sales_lines").filter(
        F.col("order_date").isNotNull() & (F.col("order_date") <= F.lit(last_day))
        & (F.col("quantity_sold") >= 0))
    recent = F.when(F.col("order_date") >= F.lit(window_start), F.col("order_code"))
    return x.groupBy("customer_code").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_code").alias("n_orders"),
        F.count_distinct(recent).alias("n_orders_28d"),
    ).withColumn("days_since_last", F.datediff(F.lit(as_of), "last_order_date").cast("int")) \
        .select("customer_code", "first_order_date", "last_order_date", "days_since_last",
                "n_orders", "n_orders_28d")


@model("order_header_conflicts")
def order_header_conflicts(wh: Warehouse) -> DataFrame:
    """Orders whose latest lines disagree on a header field (NULL is a value).

    Most orders agree, which the least and greatest value of each field show; only
    the others have their distinct values counted.
    """
    fields = {
        "n_customers": "customer_code", "n_vendors": "vendor_code",
        "n_order_dates": "order_date", "n_settle_dates": "settlement_date",
        "n_invoice_codes": "invoice_code", "n_invoice_dates": "invoice_date",
    }
    lines = wh.table("latest_sales_lines").select("order_code", *fields.values())
    edges = lines.groupBy("order_code").agg(F.count("*").alias("_n"), *[
        part.alias(f"_{name}_{c}") for c in fields.values()
        for name, part in (("min", F.min(c)), ("max", F.max(c)), ("n", F.count(c)))])
    disagree = reduce(lambda a, b: a | b, [
        F.coalesce(F.col(f"_min_{c}") != F.col(f"_max_{c}"), F.lit(False))
        | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("_n"))) for c in fields.values()])
    disputed = edges.filter(disagree).select(F.col("order_code").alias("_order"))
    same_order = lines["order_code"].eqNullSafe(disputed["_order"])
    return lines.join(disputed, same_order, "left_semi").groupBy("order_code").agg(*[
        (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("long"))).alias(n) for n, c in fields.items()])


@model("sku_group_mix_pivot")
def sku_group_mix_pivot(wh: Warehouse) -> DataFrame:
    """Monthly quantity per customer, one column per SKU group."""
    x = period_of(wh, wh.table("bridged_sales"), "order_date")
    group = F.when(F.col("sku_group_code").isin(PIVOT_SKU_GROUPS), F.col("sku_group_code")) \
        .otherwise(F.lit("OTHER"))
    cols = [*PIVOT_SKU_GROUPS, "OTHER"]
    p = x.withColumn("_g", group).groupBy("year", "month", "customer_code").pivot(
        "_g", cols).agg(F.sum("quantity"))
    return p.select("year", "month", "customer_code", *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(f"qty_{c.lower()}") for c in cols])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw exports) stating what these return.
# --------------------------------------------------------------------------

SALES_BY_VERSION = """
SELECT s.*, p.customer_code, p.region_code, p.sub_channel_code
FROM int_sales_settled s
JOIN (SELECT b.rel_customer_vendor_code, dc.customer_code, dc.region_code, dc.sub_channel_code
      FROM relationship_customer_vendor b
      JOIN dim_customer dc ON dc.customer_code_sid = b.customer_code_sid
      QUALIFY row_number() OVER (
        PARTITION BY b.rel_customer_vendor_code
        ORDER BY dc.__start_date DESC, dc.__end_date DESC, dc.customer_code DESC,
                 dc.region_code DESC NULLS LAST, dc.sub_channel_code DESC NULLS LAST) = 1) p
  ON p.rel_customer_vendor_code = s.rel_customer_vendor_code
"""

SALES_BY_CHANNEL = """
SELECT v.*, m.channel AS channel_code
FROM sales_by_version v
LEFT JOIN (SELECT DISTINCT sub_channel_code, channel FROM channel_code_mapping) m
  ON m.sub_channel_code = v.sub_channel_code
"""

REPORT_CTES = [*PERFORMANCE_CTES, ("sales_by_version", SALES_BY_VERSION),
               ("sales_by_channel", SALES_BY_CHANNEL)]

VISIT_PLAN_REL_COVERAGE_SQL = with_ctes(REPORT_CTES, """
SELECT d_date, count(*) AS n_rows, count(*) FILTER (WHERE rel_code IS NULL) AS n_unresolved,
       count(*) FILTER (WHERE active IS DISTINCT FROM '1') AS n_inactive
FROM fact_visit_plan GROUP BY d_date
""")

CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = with_ctes(REPORT_CTES, """
WITH b AS (SELECT s.customer_code, s.order_date, c.year, c.month
           FROM bridged_sales s JOIN calendar c ON c.d_date = s.order_date),
f AS (SELECT customer_code, min(order_date) AS first_day FROM b GROUP BY customer_code),
coh AS (SELECT f.customer_code, c.year AS cohort_year, c.month AS cohort_month
        FROM f JOIN calendar c ON c.d_date = f.first_day)
SELECT coh.cohort_year, coh.cohort_month, b.year, b.month,
       count(DISTINCT b.customer_code) AS n_customers
FROM b JOIN coh ON coh.customer_code = b.customer_code
WHERE b.year * 100 + b.month >= coh.cohort_year * 100 + coh.cohort_month
GROUP BY ALL
""")

UNIT_PRICE_BY_PRODUCT_MONTH_SQL = with_ctes(REPORT_CTES, """
SELECT c.year, c.month, p.product_code, sum(s.quantity) AS quantity,
       CAST(sum(s.nsr) AS DECIMAL(28,4)) AS nsr,
       CAST(sum(s.nsr) AS DOUBLE) / sum(s.quantity) AS avg_unit_price
FROM int_sales_settled s
JOIN dim_product p ON p.product_code_sid = s.product_code_sid
JOIN calendar c ON c.d_date = s.order_date
WHERE s.is_gift = '0' AND s.quantity > 0
GROUP BY ALL
""")

WEEKLY_SALES_BY_ROUTE_SQL = with_ctes(REPORT_CTES, """
SELECT c.year, c.month, c.week, split_part(s.rel_customer_route_code, '|', 2) AS route_code,
       sum(s.quantity) AS quantity, CAST(sum(s.nsr) AS DECIMAL(28,4)) AS nsr,
       count(DISTINCT s.order_no) AS n_orders,
       count(DISTINCT split_part(s.rel_customer_route_code, '|', 1)) AS n_customers
FROM int_sales_settled s JOIN calendar c ON c.d_date = s.order_date
WHERE s.rel_customer_route_code IN (SELECT rel_customer_route_code
                                    FROM relationship_customer_route)
GROUP BY ALL
""")

MONTHLY_SALES_BY_REGION_CHANNEL_SQL = with_ctes(REPORT_CTES, """
SELECT c.year, c.month, s.region_code, s.channel_code, sum(s.quantity) AS quantity,
       CAST(sum(s.nsr) AS DECIMAL(28,4)) AS nsr, count(DISTINCT s.order_no) AS n_orders,
       count(DISTINCT s.customer_code) AS n_customers
FROM sales_by_channel s JOIN calendar c ON c.d_date = s.order_date
GROUP BY ALL
""")

SALES_ROLLUP_AREA_REGION_SQL = with_ctes(REPORT_CTES, """
WITH dated AS (SELECT v.*, c.year, c.month FROM sales_by_version v JOIN calendar c ON c.d_date = v.order_date),
in_area AS (
  SELECT d.*, a.area_code FROM dated d
  LEFT JOIN (SELECT DISTINCT region_code, area_code FROM mapping_area_region) a ON a.region_code = d.region_code)
SELECT year, month, 'region' AS level, area_code, region_code, sum(quantity) AS quantity,
       CAST(sum(nsr) AS DECIMAL(28,4)) AS nsr FROM in_area GROUP BY ALL
UNION ALL
SELECT year, month, 'area', area_code, NULL, sum(quantity), CAST(sum(nsr) AS DECIMAL(28,4)) FROM in_area GROUP BY ALL
UNION ALL
SELECT year, month, 'all', NULL, NULL, sum(quantity), CAST(sum(nsr) AS DECIMAL(28,4)) FROM dated GROUP BY ALL
""")

SALES_WITHOUT_BRIDGE_SQL = with_ctes(REPORT_CTES, """
SELECT c.year, c.month, count(*) AS n_lines, sum(s.quantity) AS quantity,
       CAST(sum(s.nsr) AS DECIMAL(28,4)) AS nsr, count(DISTINCT s.order_no) AS n_orders
FROM int_sales_settled s LEFT JOIN calendar c ON c.d_date = s.order_date
WHERE s.rel_customer_vendor_code IS NULL
GROUP BY ALL
""")

SETTLEMENT_LAG_BY_VENDOR_MONTH_SQL = with_ctes(REPORT_CTES, """
SELECT c.year, c.month, l.vendor_code, count(*) AS n_lines, CAST(avg(l.lag) AS DOUBLE) AS avg_lag,
       CAST(list_sort(list(l.lag))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS INTEGER) AS median_lag,
       CAST(max(l.lag) AS INTEGER) AS max_lag
FROM (SELECT *, settlement_date - order_date AS lag FROM latest_sales_lines
      WHERE order_date IS NOT NULL AND settlement_date IS NOT NULL) l
JOIN calendar c ON c.d_date = l.order_date
GROUP BY ALL
""")

LATE_SALES_LINES_SQL = with_ctes(REPORT_CTES, """
SELECT c.year, c.month, f.first_export AS first_export_date, count(*) AS n_lines,
       sum(l.quantity_sold) AS quantity
FROM latest_sales_lines l
JOIN (SELECT customer_code, vendor_code, order_code, sku_code, isgift, quantity_sold,
             min(__export_date) AS first_export
      FROM sales_data GROUP BY ALL) f
  USING (customer_code, vendor_code, order_code, sku_code, isgift, quantity_sold)
JOIN calendar c ON c.d_date = l.order_date
WHERE f.first_export > c.eomonth
GROUP BY ALL
""")

VISIT_PLAN_LATEST_SQL = """
SELECT DISTINCT v.* FROM visit_plan_append v
WHERE v.__export_date = (SELECT max(x.__export_date) FROM visit_plan_append x
                         WHERE x.customerid = v.customerid)
"""

TOP_CUSTOMERS_PER_REGION_MONTH_SQL = with_ctes(REPORT_CTES, """
SELECT * FROM (
  SELECT year, month, region_code,
         CAST(row_number() OVER (PARTITION BY year, month, region_code
                                 ORDER BY nsr DESC, customer_code) AS INTEGER) AS rank,
         customer_code, nsr
  FROM (SELECT c.year, c.month, v.region_code, v.customer_code,
               CAST(sum(v.nsr) AS DECIMAL(28,4)) AS nsr
        FROM sales_by_version v JOIN calendar c ON c.d_date = v.order_date GROUP BY ALL)
) WHERE rank <= 10
""")

TOP_SKUS_PER_CHANNEL_MONTH_SQL = with_ctes(REPORT_CTES, """
SELECT * FROM (
  SELECT year, month, channel_code,
         CAST(row_number() OVER (PARTITION BY year, month, channel_code
                                 ORDER BY quantity DESC, product_code) AS INTEGER) AS rank,
         product_code, quantity
  FROM (SELECT c.year, c.month, v.channel_code, p.product_code, sum(v.quantity) AS quantity
        FROM sales_by_channel v
        JOIN dim_product p ON p.product_code_sid = v.product_code_sid
        JOIN calendar c ON c.d_date = v.order_date GROUP BY ALL)
) WHERE rank <= 5
""")

CUSTOMER_RECENCY_SQL = with_ctes(REPORT_CTES, """
SELECT customer_code, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(DATE '2025-06-30' - max(order_date) AS INTEGER) AS days_since_last,
       count(DISTINCT order_code) AS n_orders,
       count(DISTINCT order_code) FILTER (WHERE order_date >= DATE '2025-06-02') AS n_orders_28d
FROM latest_sales_lines
WHERE order_date IS NOT NULL AND order_date <= DATE '2025-06-29' AND quantity_sold >= 0
GROUP BY customer_code
""")


def _distinct_with_null(c: str) -> str:
    return f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"


ORDER_HEADER_CONFLICTS_SQL = with_ctes(REPORT_CTES, f"""
SELECT * FROM (
  SELECT order_code,
         {_distinct_with_null('customer_code')} AS n_customers,
         {_distinct_with_null('vendor_code')} AS n_vendors,
         {_distinct_with_null('order_date')} AS n_order_dates,
         {_distinct_with_null('settlement_date')} AS n_settle_dates,
         {_distinct_with_null('invoice_code')} AS n_invoice_codes,
         {_distinct_with_null('invoice_date')} AS n_invoice_dates
  FROM latest_sales_lines GROUP BY order_code
) WHERE n_customers > 1 OR n_vendors > 1 OR n_order_dates > 1 OR n_settle_dates > 1
     OR n_invoice_codes > 1 OR n_invoice_dates > 1
""")

_PIVOT_LIST = ", ".join(f"'{g}'" for g in PIVOT_SKU_GROUPS)
_PIVOT_COLS = ",\n       ".join(
    f"CAST(COALESCE(sum(b.quantity) FILTER (WHERE p.sku_group_code = '{g}'), 0) AS BIGINT)"
    f" AS qty_{g.lower()}" for g in PIVOT_SKU_GROUPS)

SKU_GROUP_MIX_PIVOT_SQL = with_ctes(REPORT_CTES, f"""
SELECT c.year, c.month, b.customer_code,
       {_PIVOT_COLS},
       CAST(COALESCE(sum(b.quantity) FILTER (WHERE p.sku_group_code IS NULL
            OR p.sku_group_code NOT IN ({_PIVOT_LIST})), 0) AS BIGINT) AS qty_other
FROM bridged_sales b
LEFT JOIN dim_product p ON p.product_code_sid = b.product_code_sid
JOIN calendar c ON c.d_date = b.order_date
GROUP BY ALL
""")
