"""How the steps that many tables share are planned: what is joined, broadcast and stored."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.functions.columns import day_bit, day_set
from tidemark.plans import refresh, warehouse
from tidemark.plans.field_sales import order_days
from tidemark.sources.schemas import SOURCE_SCHEMAS
from tidemark.sources.tables import write_table
from tidemark.streaming.service import resolve_plans


@pytest.fixture
def plan_of(capsys):
    def text(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return text


def test_day_sets_give_back_their_days(spark):
    days = [dt.date(2025, 5, 26) + dt.timedelta(days=n) for n in (0, 1, 1, 17, 34)]
    df = spark.createDataFrame([("a", d) for d in days], "k string, d date").groupBy("k").agg(day_set("d").alias("s"))
    month = spark.createDataFrame([(dt.date(2025, 5, 26) + dt.timedelta(days=n),) for n in range(35)], "d date")
    got = df.crossJoin(month).filter(F.getbit("s", day_bit("d")) == 1).select("d").collect()
    assert sorted(r.d for r in got) == sorted(set(days))


def test_forecast_reads_no_table_of_all_days(warehouses, monkeypatch):
    wh, read, table = warehouses("sf0.001"), set(), warehouse.Warehouse.table
    monkeypatch.setattr(warehouse.Warehouse, "table", lambda wh, name: read.add(name) or table(wh, name))
    warehouse.MODELS["month_end_active_forecast"](wh)
    assert "month_end_performance" in read
    assert not read & {"daily_customer_performance", "service_mtd_by_sku_group", "daily_achieve_segment"}


def test_tables_of_customer_days_are_not_broadcast(warehouses, plan_of):
    wh = warehouses("sf0.001")
    assert plan_of(warehouse.MODELS["daily_customer_performance"](wh)).count("SortMergeJoin [d_date") == 2
    assert "SortMergeJoin [d_date" in plan_of(warehouse.MODELS["mtd_gated_vs_ungated"](wh))


def test_segment_pass_rates_join_nothing(warehouses, plan_of):
    assert "Join" not in plan_of(warehouse.MODELS["segment_pass_rates"](warehouses("sf0.001")))


def test_late_lines_come_out_of_one_pass(warehouses, plan_of):
    plan = plan_of(warehouse.MODELS["late_sales_lines"](warehouses("sf0.001")))
    assert plan.count("FileScan parquet") == 1


def test_refresh_stores_its_tables_once(spark, monkeypatch):
    kept = []
    cut = warehouse.cut_lineage
    monkeypatch.setattr(warehouse, "cut_lineage", lambda df, folder: kept.append(folder.rsplit("/", 1)[-1]) or cut(df, folder))
    refresh.refresh_warehouse(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert kept and not set(kept) & {name for name, _, _ in refresh.WAREHOUSE_TABLES}


def test_restatement_reads_the_exports_once(warehouses, monkeypatch):
    """All that ``month_close_restatement`` adds up comes from stored lines."""
    wh, read = warehouses("sf0.001"), []
    wh.table("restated_sales")
    source = warehouse.Warehouse.source
    monkeypatch.setattr(warehouse.Warehouse, "source", lambda wh, name: read.append(name) or source(wh, name))
    warehouse.MODELS["month_close_restatement"](wh)
    assert "sales_data" not in read


@pytest.mark.parametrize("name", ["assessment_rule_replay", "assessment_gap_list"])
def test_lists_of_single_days_read_no_sums_of_all_days(name, warehouses, monkeypatch):
    wh, read, table = warehouses("sf0.001"), set(), warehouse.Warehouse.table
    monkeypatch.setattr(warehouse.Warehouse, "table", lambda wh, name: read.add(name) or table(wh, name))
    warehouse.MODELS[name](wh)
    assert "gated_group_totals" in read and "service_mtd_by_sku_group" not in read


def test_plan_days_are_checked_per_relationship(warehouses, plan_of):
    """The relationship's plan days are gathered before the first join with a dimension."""
    plan = plan_of(warehouse.MODELS["daily_service_customer"](warehouses("sf0.001")))
    joined = plan[plan.index("Join [route_code_sid"):]
    assert "bit_or" in joined and "plan_date" not in joined


def test_buyers_enter_a_sketch_once(warehouses, plan_of):
    plan = plan_of(warehouse.MODELS["buyer_sketches"](warehouses("sf0.001")))
    below = plan[plan.rindex("hll_sketch_agg"):]
    assert "HashAggregate(keys=[order_date" in below.split("Join")[0]


def test_sales_exports_are_shuffled_once(warehouses, plan_of):
    """All steps from the exports to the counted lines work on lines dealt by customer and order."""
    wh = warehouses("sf0.001")
    wh.table("gated_sales_events")
    fresh = warehouse.Warehouse(wh.spark, wh.source_dir)
    for name in ("dim_product", "customer_links"):
        fresh.use_stored(name, wh.table(name))
    plan = plan_of(warehouse.MODELS["settled_lines"](fresh))
    assert "Exchange" not in plan[:plan.index("SortMergeJoin [customer_code")]
    assert "hashpartitioning" not in plan_of(warehouse.MODELS["gated_sales_events"](wh))


def test_lines_of_unknown_customers_are_settled_once(spark):
    """Two customers without versions have the same line; made up for the test."""
    line = ("O1", "V1", "01-02-2025", None, None, None, "S1", 5, "0", 2.0, dt.date(2025, 2, 3))
    names = "order_code vendor_code order_date settlement_date invoice_code invoice_date sku_code quantity_sold isgift net_revenue __export_date".split()
    schema = SOURCE_SCHEMAS["sales_data"]
    rows = [{**{f.name: None for f in schema}, **dict(zip(names, line)), "customer_code": c} for c in ("X1", "X2", "X2")]
    sales = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(
        f"{f.name} {'double' if f.name == 'net_revenue' else f.dataType.simpleString()}" for f in schema))
    sales = sales.withColumn("net_revenue", F.col("net_revenue").cast(schema["net_revenue"].dataType))
    wh = warehouse.Warehouse(spark, data_dir("sf0.001"), overrides={"sales_data": sales})
    assert wh.table("int_sales_settled").count() == 1
    assert wh.table("bridged_sales").count() == 0


def test_stream_batches_of_plans_broadcast_no_customers(warehouses, plan_of):
    wh = warehouses("sf0.001")
    plan = plan_of(resolve_plans(wh, wh.source("visit_plan_append")))
    joins = [line for line in plan.splitlines() if "Join [customer_code" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_group_totals_are_shuffled_once(warehouses, plan_of):
    """The sums per day and the running sums work on the same shuffled sales."""
    wh = warehouses("sf0.001")
    wh.table("settled_lines")
    assert plan_of(warehouse.MODELS["gated_group_totals"](wh)).count("Exchange hashpartitioning") == 1


def test_days_of_the_cumulative_fact_are_not_shuffled(spark, warehouses, plan_of):
    """Also when no table is small enough for a broadcast."""
    wh, limit = warehouses("sf0.001"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = plan_of(warehouse.MODELS["fact_sales_settled_cumulative"](wh))
    finally:
        spark.conf.set(limit, before)
    assert "Exchange" in plan and "Exchange" not in plan[:plan.index("explode(sequence(valid_from")]


def test_visit_plans_are_shuffled_as_sets_of_days(warehouses, plan_of):
    """Plans that stay the same from export to export are gathered first, and told apart by day last."""
    plan = plan_of(warehouse.MODELS["visit_plan_links"](warehouses("sf0.001")))
    scan = plan.index("FileScan parquet [customerid")
    assert "partial_bit_or" in plan[plan.rindex("Exchange", 0, scan):scan]
    assert "Exchange" not in plan[:plan.index("explode(")]


def test_order_days_need_no_columns_after_the_order_date(spark, warehouses, plan_of):
    fresh, wh = warehouse.Warehouse(spark, data_dir("sf0.001")), warehouses("sf0.001")
    wh.table("latest_sales_lines")
    found, want = order_days(fresh), order_days(wh)
    assert "invoice_code" not in plan_of(found) and not fresh.has("latest_sales_lines")
    assert found.count() == want.count() and found.exceptAll(want).count() == 0


def test_reference_check_reads_each_table_once(warehouses, plan_of):
    plan = plan_of(warehouse.MODELS["warehouse_reference_check"](warehouses("sf0.001")))
    assert plan.count("explode(sequence(valid_from") == 1


def test_like_rows_of_a_day_are_stored_next_to_each_other(spark):
    """Each file is in the order of the column that spreads a day over tasks."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rows = spark.range(4000).select((F.col("id") % 2).alias("day"), F.sha1(F.col("id").cast("string")).alias("code"))
    write_table(rows.repartition(4), path, ["day"], cluster_by=["code"])
    files = spark.read.parquet(path).inputFiles()
    stored = [[r.code for r in spark.read.parquet(f).coalesce(1).collect()] for f in files]
    assert sum(map(len, stored)) == 4000 and all(codes == sorted(codes) for codes in stored)
