"""Declared schemas of the raw exports the warehouse reads.

Every source is read with its declared schema, never with inference, so a
malformed or drifting export fails loudly at the scan instead of silently
changing a column's type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USER_CHANGELOG = _struct(
    ("userid", S), ("username", S), ("country", S), ("region", S), ("province", S),
    ("subchannel", S), ("ranking", S), ("routeid", S), ("vendor_code", S),
    ("keyaccount", S), ("category", S), ("housenumber", S), ("street", S),
    ("suburb", S), ("city", S), ("longitude", T.DoubleType()), ("latitude", T.DoubleType()),
    ("isactive", S), ("createdate", S), ("changedate", S), ("primaryindicator", S),
    ("is_customer", S), ("is_vendor", S), ("__active", T.IntegerType()),
    ("__start_date", D), ("__end_date", D),
)

ORG_CHART = _struct(
    ("year", T.IntegerType()), ("month", T.IntegerType()), ("week", T.IntegerType()),
    ("asm_code", S), ("asm_name", S), ("tsm_code", S), ("tsm_name", S),
    ("sales_rep_code", S), ("sales_rep_name", S), ("email", S), ("route_id", S),
    ("route_id_pace", S), ("is_using", S), ("channel", S), ("target_new_customer", S),
    ("region", S),
)

SKU_MASTER = _struct(
    ("sku_code", S), ("sku_description", S), ("sku_group", S), ("sku_category", S),
    ("units_of_measure", S), ("pack_size", S), ("conversion", S), ("__export_date", D),
)

VISIT_PLAN_APPEND = _struct(
    ("customerid", T.LongType()), ("routeid", S), ("frequency", S),
    ("starting_week_visit", S), ("visitmonday", S), ("visittuesday", S),
    ("visitwednesday", S), ("visitthursday", S), ("visitfriday", S),
    ("visitsaturday", S), ("visitsunday", S), ("active", S), ("__export_date", D),
)

SALES_DATA = _struct(
    ("order_code", S), ("customer_code", S), ("vendor_code", S), ("order_date", S),
    ("settlement_date", S), ("invoice_code", S), ("invoice_date", S), ("sku_code", S),
    ("quantity_sold", T.LongType()), ("net_revenue", T.DecimalType(18, 4)), ("isgift", S),
    ("__export_date", D),
)

MAPPING_AREA_REGION = _struct(
    ("area_code", S), ("area_name", S), ("region_code", S), ("region_short_name", S),
    ("region_full_name", S),
)

CHANNEL_MASTER = _struct(
    ("channel_code", S), ("channel_name", S), ("channel_group_code", S),
    ("channel_group_name", S),
)

CHANNEL_CODE_MAPPING = _struct(
    ("sub_channel_code", S), ("sub_channel_description", S),
    ("trade_channel_description", S), ("channel", S),
)

CUSTOMER_RANKING = _struct(("ranking_code", S), ("ranking_name", S))

SKU_CATEGORY_GROUP = _struct(("sku_category", S), ("sku_category_group", S))

ASSESSMENT_CONDITION_MAPPING = _struct(
    ("sales_region_code", S), ("channel_code", S), ("ranking_code", S),
    ("assessment_segment_code", S), ("assessment_group_code", S), ("sku_group", S),
    ("min_qty_ea_mix_bysku", T.LongType()), ("min_qty_ea_mix", T.LongType()),
    ("start_date", D), ("end_date", D),
)

QTY_CONDITION = _struct(("qty_condition", T.LongType()), ("start_date", D), ("end_date", D))

DIM_DATE = _struct(
    ("d_date", D), ("year", T.IntegerType()), ("month", T.IntegerType()),
    ("week", T.IntegerType()), ("day_week", T.IntegerType()), ("is_last_week", T.IntegerType()),
    ("eoweek", D), ("eomonth", D),
)

LOCATION_HIERARCHY = _struct(
    ("hierarchy_code", S), ("hierarchy_name", S), ("hierarchy_level", S), ("parent_code", S),
)

SKU_GROUP = _struct(
    ("sku_group_code", S), ("sku_group_name", S), ("flavor", S), ("brand", S), ("category", S),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "user_changelog": USER_CHANGELOG,
    "org_chart": ORG_CHART,
    "sku_master": SKU_MASTER,
    "visit_plan_append": VISIT_PLAN_APPEND,
    "sales_data": SALES_DATA,
    "mapping_area_region": MAPPING_AREA_REGION,
    "channel_master": CHANNEL_MASTER,
    "channel_code_mapping": CHANNEL_CODE_MAPPING,
    "customer_ranking": CUSTOMER_RANKING,
    "sku_category_group": SKU_CATEGORY_GROUP,
    "assessment_condition_mapping": ASSESSMENT_CONDITION_MAPPING,
    "qty_condition": QTY_CONDITION,
    "dim_date": DIM_DATE,
    "location_hierarchy": LOCATION_HIERARCHY,
    "sku_group": SKU_GROUP,
}
