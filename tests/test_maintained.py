"""Tables rebuilt key by key equal full builds, and only the keys that a change reaches are rebuilt."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import Warehouse
from tidemark.plans.maintained import LEVELS, HierarchyStore, RelationshipStore
from tidemark.sources.storage import DerivedTable, input_digest


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same(got, want):
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def codes(df):
    return {r[0] for r in df.collect()}


def changed_source(wh, name, where, **values):
    """The warehouse with made-up values in some rows of one export."""
    rows = wh.source(name)
    new = rows.withColumns({c: F.when(where, F.lit(v)).otherwise(F.col(c)) for c, v in values.items()})
    return Warehouse(wh.spark, wh.source_dir, overrides={name: new})


def test_derived_rows_follow_their_inputs(spark):
    table = DerivedTable(spark, folder(), "k")

    def refresh(rows):
        df = spark.createDataFrame(rows, "k string, v int")
        rebuilt = table.refresh(input_digest(df, "k", ["v"]), lambda keys: df.filter("v > 0").join(
            keys.withColumnRenamed("k", "_k"), F.col("k").eqNullSafe(F.col("_k")), "left_semi"))
        assert sorted(map(tuple, table.read().select("k", "v").collect()), key=str) == sorted(((k, v) for k, v in rows if v and v > 0), key=str)
        return codes(rebuilt)

    assert refresh([("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", None)]) == {"a", "b", "c", None}
    assert refresh([("a", 2), ("a", 1), ("b", 3), (None, 4), ("c", None)]) == set()
    assert refresh([("a", 2), ("b", 3), (None, 5), ("c", 1)]) == {"a", "c", None}
    assert refresh([("b", -3)]) == {"a", "b", "c", None}
    assert refresh([("b", -3)]) == set()
    for value in range(1, 12):  # enough parts to be merged
        assert refresh([("b", value), ("d", 7)]) == ({"b", "d"} if value == 1 else {"b"})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_relationship_is_rebuilt_for_affected_customers(spark, warehouses, scale):
    wh, store = warehouses(scale), RelationshipStore(spark, folder())
    store.refresh(wh)
    same(store.relationship(wh), wh.table("relationship"))
    assert store.refresh(wh).isEmpty()
    customer, vendor = wh.table("bridge_relationship").filter("customer_code is not null").select("customer_code", "vendor_code").first()
    moved = changed_source(wh, "user_changelog", F.col("userid") == customer, routeid="elsewhere")
    assert codes(store.refresh(moved)) == {customer}
    same(store.relationship(moved), moved.table("relationship"))
    assert codes(store.refresh(wh)) == {customer}
    closed = changed_source(wh, "user_changelog", F.col("userid") == vendor, is_vendor="0")
    served = wh.table("active_customer_links").filter(F.col("c_vendor") == vendor).select("customer_code").distinct()
    assert codes(store.refresh(closed)) == codes(served)
    same(store.relationship(closed), closed.table("relationship"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hierarchy_changes_reach_the_levels_below(spark, warehouses, scale):
    wh, store = warehouses(scale), HierarchyStore(spark, folder())

    def refresh(now):
        rebuilt = {name: codes(keys) for name, keys in store.refresh(now).items()}
        for name in LEVELS:
            same(store.dimension(now, name), now.table(name))
        return rebuilt

    refresh(wh)
    assert not any(refresh(wh).values())
    chart = wh.source("org_chart")
    asm = chart.filter("asm_code is not null and tsm_code is not null").agg(F.min("asm_code")).first()[0]
    below = lambda column: codes(chart.filter((F.col("asm_code") == asm) & F.col(column).isNotNull()).select(column))
    renamed = changed_source(wh, "org_chart", (F.col("asm_code") == asm) & (F.col("month") == 1) & (F.col("week") == 1), asm_name="Made-up Name")
    rebuilt = refresh(renamed)
    assert rebuilt["dim_asm"] == {asm} and not rebuilt["dim_route"]
    assert rebuilt["dim_tsm"] == below("tsm_code") and rebuilt["dim_sales_rep"] >= below("sales_rep_code")
    route = chart.filter("route_id_pace = route_id").agg(F.max("route_id")).first()[0]
    idle = changed_source(renamed, "org_chart", (F.col("route_id") == route) & (F.col("month") == 1) & (F.col("week") == 1), is_using="Made-up")
    idle = Warehouse(spark, data_dir(scale), overrides={"org_chart": idle.source("org_chart")})
    rebuilt = refresh(idle)
    assert rebuilt["dim_route"] == {route} and not rebuilt["dim_asm"] | rebuilt["dim_tsm"]
    assert rebuilt["dim_sales_rep"] == codes(chart.filter((F.col("route_id_pace") == route) & F.col("sales_rep_code").isNotNull()).select("sales_rep_code"))
