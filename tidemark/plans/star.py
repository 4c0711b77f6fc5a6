"""The star form of the warehouse: one sales fact that carries the key of every
dimension version valid on the order date, and a check of all references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.temporal import point_in_time_join, split_at_boundaries
from tidemark.plans.sales import LINE_KEY
from tidemark.plans.warehouse import Warehouse, model

CUSTOMER_KEYS = ["customer_code_sid", "rel_code", "vendor_code_sid", "route_code_sid",
                 "sr_code_sid", "tsm_code_sid", "asm_code_sid"]


def _with_greatest(pieces: DataFrame, versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Attach ``columns`` of the greatest version of ``key`` valid on each piece's first day."""
    found = versions.select(F.col(key).alias("_key"), F.struct(*columns).alias("_v"),
                            F.col("__start_date").alias("_from"), F.col("__end_date").alias("_to"))
    joined = point_in_time_join(pieces, found, [(key, "_key")], "__start_date", "_from", "_to")
    best = joined.groupBy(*pieces.columns).agg(F.max("_v").alias("_v"))
    return best.select(*pieces.columns, *[F.col(f"_v.{c}") for c in columns if c not in pieces.columns])


@model("customer_star_keys", shared=True)
def customer_star_keys(wh: Warehouse) -> DataFrame:
    """Per customer and piece of time, the one version of each dimension that a sale gets."""
    customers = wh.table("dim_customer").select(
        "customer_code", "customer_code_sid", F.col("__start_date").alias("_started"),
        F.col("__end_date").alias("_ended"), "__start_date", "__end_date")
    relations = wh.table("bridge_relationship").select(
        "customer_code", "customer_code_sid", "rel_code", "vendor_code_sid", "route_code_sid",
        "__start_date", "__end_date")
    reps = wh.table("dim_sales_rep").select("route_code_sid", "sr_code_sid", "tsm_code_sid",
                                            "__start_date", "__end_date")
    visits = relations.select("customer_code", "route_code_sid").distinct().join(reps, "route_code_sid")
    x = split_at_boundaries([customers, relations, visits], "customer_code")
    x = _with_greatest(x, customers, "customer_code", ["_started", "_ended", "customer_code_sid"])
    x = _with_greatest(x.drop("_started", "_ended"), relations, "customer_code_sid",
                       ["rel_code", "vendor_code_sid", "route_code_sid"])
    x = _with_greatest(x, reps, "route_code_sid", ["sr_code_sid", "tsm_code_sid"])
    managers = wh.table("dim_tsm").select("tsm_code_sid", "asm_code_sid")
    return x.join(managers, "tsm_code_sid", "left").select(
        "customer_code", "__start_date", "__end_date", *CUSTOMER_KEYS)


@model("sales_star_fact")
def sales_star_fact(wh: Warehouse) -> DataFrame:
    """One row per latest sales line with its dimension keys; none is lost or repeated."""
    lines = wh.table("latest_sales_lines").select(*LINE_KEY, "order_date", "net_revenue")
    products = wh.table("dim_product").select(
        F.col("product_code").alias("_product"), "product_code_sid",
        F.col("__start_date").alias("_from"), F.col("__end_date").alias("_to"))
    keys = wh.table("customer_star_keys").withColumnRenamed("customer_code", "_customer")
    x = point_in_time_join(lines, products, [("sku_code", "_product")], "order_date", "_from", "_to")
    x = point_in_time_join(x, keys, [("customer_code", "_customer")], "order_date")
    return x.select(*lines.columns, *CUSTOMER_KEYS, "product_code_sid")


# Target table, its column, and the tables that refer to it.
REFERENCES = [
    ("dim_area", "area_code", ["dim_region"]),
    ("dim_region", "region_code", ["dim_customer", "dim_vendor", "dim_route"]),
    ("dim_channel_group", "channel_group_code", ["dim_channel"]),
    ("dim_channel", "channel_code", ["dim_subchannel", "dim_route"]),
    ("dim_subchannel", "sub_channel_code", ["dim_customer"]),
    ("dim_ranking", "ranking_code", ["dim_customer"]),
    ("dim_sku_group", "sku_group_code", ["dim_product"]),
    ("dim_asm", "asm_code_sid", ["dim_tsm"]),
    ("dim_tsm", "tsm_code_sid", ["dim_sales_rep"]),
    ("dim_route", "route_code_sid", ["dim_sales_rep", "relationship", "relationship_customer_route"]),
    ("dim_customer", "customer_code_sid",
     ["relationship", "relationship_customer_route", "relationship_customer_vendor"]),
    ("dim_vendor", "vendor_code_sid", ["relationship", "relationship_customer_vendor"]),
    ("relationship", "rel_code", ["fact_visit_plan", "fact_sales_settled_cumulative"]),
    ("relationship_customer_vendor", "rel_customer_vendor_code", ["fact_sales_settled"]),
    ("relationship_customer_route", "rel_customer_route_code", ["fact_sales_settled"]),
    ("dim_product", "product_code_sid", ["detailed_sales_product", "fact_sales_settled_cumulative"]),
]


def value_counts(table: DataFrame, columns: list[str], count: str) -> DataFrame:
    """How often each value of ``columns`` occurs, by ``_column`` and ``_value``.  The table is read
    once for all of them, and a frequent value is one row from the start."""
    values = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).alias("_value")) for c in columns])
    return table.select(F.inline(values)).groupBy("_column", "_value").agg(F.count(F.lit(1)).alias(count))


def reference_figures() -> list[F.Column]:
    """What ``_rows`` per ``_value`` and its ``_targets`` say about a reference: how many rows have a
    NULL value, one that lacks a target or one that has several."""
    rows, known = F.col("_rows"), F.col("_value").isNotNull()

    def total(condition: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, rows)), F.lit(0)).alias(name)

    return [total(F.lit(True), "n_rows"), total(~known, "n_null"),
            total(known & F.col("_targets").isNull(), "n_orphan"), total(F.col("_targets") > 1, "n_ambiguous")]


def reference_check(referring: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """One row: the ``reference_figures`` of ``column``."""
    targets = value_counts(target, [target_column], "_targets").drop("_column")
    return value_counts(referring, [column], "_rows").join(targets, "_value", "left").agg(*reference_figures())


@model("warehouse_reference_check")
def warehouse_reference_check(wh: Warehouse) -> DataFrame:
    """Every reference between warehouse tables: values without a target, and values that
    would multiply the rows of a join."""
    references = [(table, "channel" if (table, key) == ("dim_route", "channel_code") else key, target)
                  for target, key, tables in REFERENCES for table in tables]
    names = ["table_name", "column_name", "target_name"]
    listed = wh.spark.createDataFrame(references, ", ".join(f"{name} string" for name in names))
    values = reduce(DataFrame.unionByName, [
        value_counts(wh.table(table), [c for t, c, _ in references if t == table], "_rows").withColumn("table_name", F.lit(table))
        for table in dict.fromkeys(table for table, _, _ in references)])
    targets = reduce(DataFrame.unionByName, [
        value_counts(wh.table(target), [key], "_targets").select(F.lit(target).alias("target_name"), "_value", "_targets")
        for target, key, _ in REFERENCES])
    found = (values.withColumnRenamed("_column", "column_name").join(F.broadcast(listed), ["table_name", "column_name"])
             .join(targets, ["target_name", "_value"], "left"))
    counted = found.groupBy(*names).agg(*reference_figures())
    return listed.join(counted, names, "left").fillna(0)
