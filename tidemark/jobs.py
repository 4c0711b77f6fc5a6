"""Warehouse jobs: one function per table, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw exports (``<table>.parquet``).  Jobs of one session
share a ``Warehouse`` as long as the exports stay as they are, so a table that several
jobs read is built once.

Session settings: ``spark.tidemark.run.date`` (yyyy-MM-dd) runs the jobs for another
day and ``spark.tidemark.calendar.months`` lengthens the fiscal calendar;
``spark.tidemark.output.dir`` is where jobs that write keep their tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.fiscal import FiscalSpec
from tidemark.plans import incremental
from tidemark.plans.maintained import HierarchyStore, RelationshipStore
from tidemark.plans.performance import PERFORMANCE_FLAGS
from tidemark.plans.refresh import refresh_warehouse
from tidemark.plans.warehouse import Warehouse, WarehouseConfig
from tidemark.sources.storage import files_state

PERFORMANCE_COLUMNS = ["d_date", "SOL_date", "customer_code_sid", "customer_code",
                       *PERFORMANCE_FLAGS, "mtd_qty", "mtd_nsr"]

_WAREHOUSES: dict[tuple, Warehouse] = {}


def session_config(spark: SparkSession) -> WarehouseConfig:
    """The run date and calendar that the session's settings ask for."""
    standard = WarehouseConfig()
    day = spark.conf.get("spark.tidemark.run.date", standard.as_of.isoformat())
    months = spark.conf.get("spark.tidemark.calendar.months", str(standard.fiscal.n_months))
    return WarehouseConfig(as_of=dt.date.fromisoformat(day), fiscal=FiscalSpec(n_months=int(months)))


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The session's warehouse over ``source_dir`` in its present state."""
    config = session_config(spark)
    key = (spark.sparkContext.applicationId, source_dir, files_state(spark, source_dir), config)
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse(spark, source_dir, config)
    return _WAREHOUSES[key]


def build(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Any warehouse table by name; it is not stored for a caller that may write it anyway."""
    return warehouse_for(spark, source_dir).planned(name)


def approx_distinct_buyers_by_region_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct buying customers per region and day."""
    return build(spark, source_dir, "approx_distinct_buyers_by_region_day")


def approx_distinct_buyers_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per region and fiscal month, from daily sketches."""
    return build(spark, source_dir, "approx_distinct_buyers_by_region_month")


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of order value per channel and month (Greenwald-
    Khanna sketches, rank error well under 1%)."""
    return build(spark, source_dir, "approx_order_value_quantiles")


def changelog_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping, inverted and multiply open versions and malformed creation dates in
    the change log, counted per user id."""
    return build(spark, source_dir, "changelog_quality_report")


def customer_daily_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer version and calendar day it covers."""
    return build(spark, source_dir, "customer_daily_state")


def customer_first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by fiscal month of first bridged purchase, and how many of each cohort
    buy in each later month."""
    return build(spark, source_dir, "customer_first_purchase_cohorts")


def customer_location_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions with missing, zero or out-of-country coordinates."""
    return build(spark, source_dir, "customer_location_anomalies")


def customer_mix_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers by the share of each SKU group in their bridged purchases
    (k-means, iterated on the executors by Spark ML)."""
    return build(spark, source_dir, "customer_mix_clusters")


def customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase recency per customer as of the extraction date."""
    return build(spark, source_dir, "customer_recency")


def customer_version_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer version valid on ``as_of`` (overlaps give several rows)."""
    return build(spark, source_dir, "customer_version_as_of")


def customer_version_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history as the dimension sees it: consecutive versions with equal
    attributes that touch or overlap merge into one island."""
    return build(spark, source_dir, "customer_version_compaction")


def daily_achieve_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serviced customer-day rows that pass every segment their tier requires."""
    return build(spark, source_dir, "daily_achieve_ranking")


def daily_achieve_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per serviced customer-day row and segment it passes."""
    return build(spark, source_dir, "daily_achieve_segment")


def daily_active_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serviced customer-days on which some SKU group's gated MTD quantity reaches the
    lowest quantity condition in force."""
    return build(spark, source_dir, "daily_active_customer")


def daily_customer_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense daily snapshot: every calendar day x every customer ever in service, with
    flags and ungated MTD measures."""
    return build(spark, source_dir, "daily_customer_performance")


def daily_service_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in service each day: an active, resolved plan exported on the day's
    governing date and every master-data check passing."""
    return build(spark, source_dir, "daily_service_customer")


def detailed_sales_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of the settled sales, not made distinct."""
    return build(spark, source_dir, "detailed_sales_product")


def dim_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct areas of the area-region mapping."""
    return build(spark, source_dir, "dim_area")


def dim_asm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 area managers; a version ends on the last day observed."""
    return build(spark, source_dir, "dim_asm")


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct channels with their channel group code."""
    return build(spark, source_dir, "dim_channel")


def dim_channel_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct channel groups."""
    return build(spark, source_dir, "dim_channel_group")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customers; inactive customers stay, ``__is_active`` is the log's flag."""
    return build(spark, source_dir, "dim_customer")


def dim_date_sol(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fiscal calendar with each day's governing date (month-end freeze)."""
    return build(spark, source_dir, "dim_date_sol")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 products from the daily product master; a version last seen on the day
    before ``as_of`` is left open (ends 2099-12-31)."""
    return build(spark, source_dir, "dim_product")


def dim_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer tiers."""
    return build(spark, source_dir, "dim_ranking")


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions with their area; ``region_name`` comes from a location hierarchy
    (``hierarchy_code``, ``hierarchy_name``) when one is supplied as the
    ``location_hierarchy`` override, else NULL."""
    return build(spark, source_dir, "dim_region")


def dim_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 routes; ``is_active`` is the org chart's in-use text, the region is
    matched on its short name."""
    return build(spark, source_dir, "dim_route")


def dim_sales_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 sales reps tracking name, email, territory-manager version and route
    version (matched on the visit-plan route id)."""
    return build(spark, source_dir, "dim_sales_rep")


def dim_sku_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKU groups with the flavours, brands and categories of their products."""
    return build(spark, source_dir, "dim_sku_group")


def dim_subchannel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-channels renamed; stored sorted by code, trade channel, channel."""
    return build(spark, source_dir, "dim_subchannel")


def dim_tsm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 territory managers; the area manager's version is an attribute, so a new
    area-manager version starts a new territory-manager version."""
    return build(spark, source_dir, "dim_tsm")


def dim_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 vendors (distributors) from the same change log."""
    return build(spark, source_dir, "dim_vendor")


def fact_sales_settled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order headers of the settled-sales lines."""
    return build(spark, source_dir, "fact_sales_settled")


def fact_sales_settled_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gated MTD per serviced customer-day and product, keyed by the relationship valid
    on the governing date and the product version valid on the day."""
    return build(spark, source_dir, "fact_sales_settled_cumulative")


def fact_visit_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factless fact of validated daily plan rows with the relationship valid that day."""
    return build(spark, source_dir, "fact_visit_plan")


def int_sales_settled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest line exports with product, customer-vendor and customer-route versions
    resolved at the order date; distinct rows."""
    return build(spark, source_dir, "int_sales_settled")


def late_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines first exported after their order's fiscal month had closed."""
    return build(spark, source_dir, "late_sales_lines")


def latest_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest export of each sales line, with its text dates parsed."""
    return build(spark, source_dir, "latest_sales_lines")


def month_end_active_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast, on day ``forecast_day`` of each fiscal month, which serviced customers
    will be active and pass their tier at month end."""
    return build(spark, source_dir, "month_end_active_forecast")


def month_end_kpis_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end serviced, active and tier-achieving customers per route."""
    return build(spark, source_dir, "month_end_kpis_by_route")


def monthly_sales_by_region_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly settled-sales totals by the customer's region and channel."""
    return build(spark, source_dir, "monthly_sales_by_region_channel")


def mtd_gated_vs_ungated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gated MTD quantity (summed over SKU groups) against the ungated snapshot measure,
    per serviced customer-day."""
    return build(spark, source_dir, "mtd_gated_vs_ungated")


def new_customer_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customers won per route and fiscal month against the route's target."""
    return build(spark, source_dir, "new_customer_vs_target")


def order_header_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose latest lines disagree on a header field (NULL is a value)."""
    return build(spark, source_dir, "order_header_conflicts")


def org_chart_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Half-month org-chart rows expanded to the calendar days they govern."""
    return build(spark, source_dir, "org_chart_daily")


def org_chart_unmapped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Org-chart rows no day uses, or whose region or visit-plan route is unknown."""
    return build(spark, source_dir, "org_chart_unmapped_rows")


def org_name_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name changes of area managers, territory managers and sales reps, flagged
    ``reverted`` when a later version of the code has the old name."""
    return build(spark, source_dir, "org_name_changes")


def product_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed days on which a product's attributes differ from its previous observed
    day, with the number of the seven attributes that changed."""
    return build(spark, source_dir, "product_change_events")


def ranking_migrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers moving between tiers, counted per fiscal month of the new version."""
    return build(spark, source_dir, "ranking_migrations")


def relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-way bridge: periods in which customer, distributor and route versions are
    all valid."""
    return build(spark, source_dir, "relationship")


def relationship_customer_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge: periods in which an active customer version and a route version are both
    valid."""
    return build(spark, source_dir, "relationship_customer_route")


def relationship_customer_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge: periods in which an active customer version and its distributor's version
    are both valid."""
    return build(spark, source_dir, "relationship_customer_vendor")


def route_customer_counts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers assigned to each route on each calendar day."""
    return build(spark, source_dir, "route_customer_counts_daily")


def sales_export_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export row whose order date parses, dates typed, repeats kept."""
    return build(spark, source_dir, "sales_export_load")


def sales_export_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export rows set aside because the order date is missing or malformed."""
    return build(spark, source_dir, "sales_export_quarantine")


def sales_rep_daily_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rep's route, territory manager and area manager on each day."""
    return build(spark, source_dir, "sales_rep_daily_hierarchy")


def sales_rollup_area_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly quantity and revenue by region, by area and overall (a rollup)."""
    return build(spark, source_dir, "sales_rollup_area_region")


def sales_without_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled-sales lines with no customer-vendor relationship, per order month."""
    return build(spark, source_dir, "sales_without_bridge")


def sampled_sales_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly ``ceil(rate * n)`` lines drawn uniformly without replacement from each
    (distributor, fiscal month) stratum of ``n`` lines."""
    return build(spark, source_dir, "sampled_sales_audit")


def segment_pass_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and region: serviced customers and those passing each segment and their
    whole tier."""
    return build(spark, source_dir, "segment_pass_rates")


def service_mtd_by_sku_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gated MTD quantity and revenue per serviced customer-day and SKU group."""
    return build(spark, source_dir, "service_mtd_by_sku_group")


def serviced_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in service during a fiscal month who bought nothing in it."""
    return build(spark, source_dir, "serviced_without_sales")


def settlement_lag_by_vendor_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-settlement days per distributor and fiscal month."""
    return build(spark, source_dir, "settlement_lag_by_vendor_month")


def sku_group_mix_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly quantity per customer, one column per SKU group."""
    return build(spark, source_dir, "sku_group_mix_pivot")


def top_customers_per_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top customers by net revenue per region and fiscal month."""
    return build(spark, source_dir, "top_customers_per_region_month")


def top_skus_per_channel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top products by quantity per channel and fiscal month."""
    return build(spark, source_dir, "top_skus_per_channel_month")


def unit_price_by_product_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average paid unit net price per product and fiscal month."""
    return build(spark, source_dir, "unit_price_by_product_month")


def vendor_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers each distributor serves in each fiscal month."""
    return build(spark, source_dir, "vendor_customer_counts")


def version_overlap_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of different versions of one customer or vendor valid on a common day."""
    return build(spark, source_dir, "version_overlap_conflicts")


def visit_plan_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer id's plan rows of its latest export day."""
    return build(spark, source_dir, "visit_plan_latest")


def visit_plan_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan rows the plan fact drops, with the first check each fails."""
    return build(spark, source_dir, "visit_plan_rejections")


def visit_plan_rel_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily plan rows, those without a relationship and inactive ones."""
    return build(spark, source_dir, "visit_plan_rel_coverage")


def weekly_sales_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled-sales totals per fiscal week and route (customer-route bridged)."""
    return build(spark, source_dir, "weekly_sales_by_route")


def assessment_gap_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each serviced customer lacks, per week, in every assessment group of its tier."""
    return build(spark, source_dir, "assessment_gap_list")


def customer_month_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's month ends compared: sales change, activity won, kept or lost."""
    return build(spark, source_dir, "customer_month_trend")


def dim_date_sol(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar with the day whose master data governs each day."""
    return build(spark, source_dir, "dim_date_sol")


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose published month-end results were changed by late exports."""
    return build(spark, source_dir, "month_close_restatement")


def route_call_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned calls per route and week, and how many met an order."""
    return build(spark, source_dir, "route_call_productivity")


def sales_star_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sales line with the key of each dimension version valid that day."""
    return build(spark, source_dir, "sales_star_fact")


def warehouse_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between warehouse tables without a target or with several."""
    return build(spark, source_dir, "warehouse_reference_check")


def assessment_rule_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end customers who would lose or win their tier under the rules of 2025-03-31."""
    return build(spark, source_dir, "assessment_rule_replay")


def rep_call_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales rep's calls per day, with the last order and what activity still needs."""
    return build(spark, source_dir, "rep_call_sheet")


def sales_team_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly figures of every sales rep, territory manager and area manager."""
    return build(spark, source_dir, "sales_team_scorecard")


# --------------------------------------------------------------------------
# Jobs that write: the refresh and the incremental loads.  Their folder stays the
# same from session to session, so that a new session resumes a stopped one's work.
# --------------------------------------------------------------------------


def output_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """Where a writing job keeps its tables for one source folder."""
    base = (spark.conf.get("spark.tidemark.output.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir"))
    tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/tidemark/{job}/{tag}"


def warehouse_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write every warehouse table for the run date in dependency
    order, resuming after a stop; one report row per table."""
    return refresh_warehouse(spark, source_dir, output_root(spark, "warehouse", source_dir),
                             session_config(spark))


def warehouse_refresh_for_date(spark: SparkSession, source_dir: str,
                               run_date: dt.date = dt.date(2025, 4, 28)) -> DataFrame:
    """Write every warehouse table as it was known on ``run_date`` and return the daily
    customer performance up to the day before."""
    config = WarehouseConfig(as_of=run_date, fiscal=session_config(spark).fiscal, known_only=True)
    written = refresh_warehouse(spark, source_dir,
                                output_root(spark, "warehouse_as_known", source_dir), config)
    path = written.filter("table_name = 'daily_customer_performance'").first()["path"]
    return spark.read.parquet(path).select(*PERFORMANCE_COLUMNS)


def sales_lines_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge new, late and enlarged sales exports into the latest-line table."""
    return incremental.sales_lines_upsert(spark, source_dir, output_root(spark, "sales_lines", source_dir),
                                          session_config(spark))


def product_versions_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply new and late product-master exports to the product versions."""
    return incremental.product_versions_upsert(
        spark, source_dir, output_root(spark, "product_versions", source_dir), session_config(spark))


def relationship_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored customer-distributor-route relationship up to date, for the
    customers that a master-data change reaches."""
    wh = warehouse_for(spark, source_dir)
    store = RelationshipStore(spark, output_root(spark, "relationship", source_dir))
    store.refresh(wh)
    return store.relationship(wh)


def sales_hierarchy_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored versions of the sales hierarchy up to date, from area managers
    down, and return the sales reps'."""
    wh = warehouse_for(spark, source_dir)
    store = HierarchyStore(spark, output_root(spark, "sales_hierarchy", source_dir))
    store.refresh(wh)
    return store.dimension(wh, "dim_sales_rep")
