"""Each warehouse model equals its reference SQL (DuckDB over the raw exports)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tidemark.plans import bridges, dimensions, performance, sales, visits

CASES = {
    "dim_area": dimensions.DIM_AREA_SQL,
    "dim_region": dimensions.DIM_REGION_SQL,
    "dim_sku_group": dimensions.DIM_SKU_GROUP_SQL,
    "dim_date_sol": dimensions.DIM_DATE_SOL_SQL,
    "dim_channel": dimensions.DIM_CHANNEL_SQL,
    "dim_channel_group": dimensions.DIM_CHANNEL_GROUP_SQL,
    "dim_subchannel": dimensions.DIM_SUBCHANNEL_SQL,
    "dim_ranking": dimensions.DIM_RANKING_SQL,
    "dim_customer": dimensions.DIM_CUSTOMER_SQL,
    "dim_vendor": dimensions.DIM_VENDOR_SQL,
    "org_chart_daily": dimensions.ORG_CHART_DAILY_SQL,
    "dim_product": dimensions.DIM_PRODUCT_SQL,
    "dim_asm": dimensions.DIM_ASM_SQL,
    "dim_tsm": dimensions.DIM_TSM_SQL,
    "dim_route": dimensions.DIM_ROUTE_SQL,
    "dim_sales_rep": dimensions.DIM_SALES_REP_SQL,
    "relationship_customer_route": bridges.RELATIONSHIP_CUSTOMER_ROUTE_SQL,
    "relationship_customer_vendor": bridges.RELATIONSHIP_CUSTOMER_VENDOR_SQL,
    "relationship": bridges.RELATIONSHIP_SQL,
    "latest_sales_lines": sales.LATEST_SALES_LINES_SQL,
    "int_sales_settled": sales.INT_SALES_SETTLED_SQL,
    "fact_sales_settled": sales.FACT_SALES_SETTLED_SQL,
    "detailed_sales_product": sales.DETAILED_SALES_PRODUCT_SQL,
    "sales_export_load": sales.SALES_EXPORT_LOAD_SQL,
    "sales_export_quarantine": sales.SALES_EXPORT_QUARANTINE_SQL,
    "fact_visit_plan": visits.FACT_VISIT_PLAN_SQL,
    "daily_service_customer": visits.DAILY_SERVICE_CUSTOMER_SQL,
    "service_mtd_by_sku_group": performance.SERVICE_MTD_BY_SKU_GROUP_SQL,
    "fact_sales_settled_cumulative": performance.FACT_SALES_SETTLED_CUMULATIVE_SQL,
    "daily_active_customer": performance.DAILY_ACTIVE_CUSTOMER_SQL,
    "daily_achieve_segment": performance.DAILY_ACHIEVE_SEGMENT_SQL,
    "daily_achieve_ranking": performance.DAILY_ACHIEVE_RANKING_SQL,
    "daily_customer_performance": performance.DAILY_CUSTOMER_PERFORMANCE_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_model_matches_reference_sql(name, scale, warehouses, duck):
    wh = warehouses(scale)
    assert_same_rows(wh.table(name), duck(scale), CASES[name])
