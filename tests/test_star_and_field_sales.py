"""The star fact, the reference check and the field-sales lists."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tidemark.operators.temporal import split_at_boundaries
from tidemark.plans import Warehouse, WarehouseConfig, field_sales
from tidemark.plans.sales import LINE_KEY
from tidemark.plans.star import reference_check

LISTS = {
    "customer_month_trend": (field_sales.CUSTOMER_MONTH_TREND_SQL, ["daily_customer_performance"]),
    "route_call_productivity": (field_sales.ROUTE_CALL_PRODUCTIVITY_SQL,
                                ["fact_visit_plan", "latest_sales_lines"]),
    "assessment_gap_list": (field_sales.ASSESSMENT_GAP_LIST_SQL,
                            ["daily_service_customer", "service_mtd_by_sku_group"]),
    "assessment_rule_replay": (field_sales.ASSESSMENT_RULE_REPLAY_SQL,
                               ["daily_service_customer", "service_mtd_by_sku_group"]),
    "rep_call_sheet": (field_sales.REP_CALL_SHEET_SQL,
                       ["fact_visit_plan", "latest_sales_lines", "bridged_sales", "sales_rep_daily_hierarchy"]),
    "sales_team_scorecard": (field_sales.SALES_TEAM_SCORECARD_SQL,
                             ["daily_service_customer", "daily_active_customer", "daily_achieve_ranking", "new_customer_vs_target",
                              "int_sales_settled", "relationship_customer_route", "sales_rep_daily_hierarchy"]),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", list(LISTS))
def test_list_matches_reference_sql(name, scale, warehouses):
    wh = warehouses(scale)
    sql, tables = LISTS[name]
    con = duckdb.connect()
    for table in tables:
        con.register(table, wh.table(table).toArrow())
    con.register("fiscal_calendar", wh.calendar().toArrow())
    for rules in ("assessment_condition_mapping", "qty_condition"):
        con.register(rules, wh.source(rules).toArrow())
    assert wh.table(name).count() > 0
    assert_same_rows(wh.table(name), con, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_star_fact_keeps_every_line_once_with_the_newest_version(scale, warehouses):
    wh = warehouses(scale)
    star, lines = wh.table("sales_star_fact"), wh.table("latest_sales_lines")
    copied = [*LINE_KEY, "order_date", "net_revenue"]
    assert star.count() == lines.count()
    assert star.select(*copied).exceptAll(lines.select(*copied)).count() == 0
    con = duckdb.connect()
    for table in ("latest_sales_lines", "dim_customer", "relationship", "dim_sales_rep", "dim_tsm"):
        con.register(table, wh.table(table).toArrow())
    picked = star.select(*LINE_KEY, "customer_code_sid", "rel_code", "sr_code_sid", "asm_code_sid")
    assert_same_rows(picked, con, """
        WITH c AS (SELECT l.*, (SELECT customer_code_sid FROM dim_customer d
            WHERE d.customer_code = l.customer_code AND l.order_date BETWEEN __start_date AND __end_date
            ORDER BY __start_date DESC, __end_date DESC LIMIT 1) AS customer_code_sid FROM latest_sales_lines l),
        r AS (SELECT c.*, (SELECT max((rel_code, vendor_code_sid, route_code_sid)) FROM relationship b
            WHERE b.customer_code_sid = c.customer_code_sid
              AND c.order_date BETWEEN __start_date AND __end_date) AS b FROM c),
        s AS (SELECT r.*, b[1] AS rel_code, (SELECT max((sr_code_sid, tsm_code_sid)) FROM dim_sales_rep p
            WHERE p.route_code_sid = b[3] AND r.order_date BETWEEN __start_date AND __end_date) AS p FROM r)
        SELECT s.*, p[1] AS sr_code_sid, asm_code_sid FROM s LEFT JOIN dim_tsm t ON t.tsm_code_sid = p[2]""")


def test_pieces_of_time_do_not_overlap(spark):
    day = dt.date
    ranges = spark.createDataFrame(
        [("a", day(2025, 1, 1), day(2025, 1, 10)), ("a", day(2025, 1, 5), day(2025, 1, 7))],
        "k string, __start_date date, __end_date date")
    got = sorted(tuple(r) for r in split_at_boundaries([ranges], "k").collect())
    assert got == [("a", day(2025, 1, 1), day(2025, 1, 4)), ("a", day(2025, 1, 5), day(2025, 1, 7)),
                   ("a", day(2025, 1, 8), day(2025, 1, 10))]


def test_reference_check_counts_rows(spark):
    facts = spark.createDataFrame([("a",), ("a",), ("b",), ("x",), (None,)], "k string")
    targets = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    assert tuple(reference_check(facts, "k", targets, "k").first()) == (5, 1, 1, 1)
    assert tuple(reference_check(facts.limit(0), "k", targets, "k").first()) == (0, 0, 0, 0)


def test_run_dates_side_by_side(spark, warehouses):
    folder, full = data_dir("sf0.001"), warehouses("sf0.001")
    for run_date in (dt.date(2025, 2, 10), dt.date(2025, 4, 28)):
        wh = Warehouse(spark, folder, WarehouseConfig(as_of=run_date, known_only=True))
        last_seen = full.source("sku_master").filter(F.col("__export_date") == F.lit(run_date - dt.timedelta(1)))
        still_open = wh.table("dim_product").filter(F.year("__end_date") == 2099)
        assert still_open.select("product_code").distinct().count() == last_seen.select("sku_code").distinct().count() > 0
        days = wh.table("daily_customer_performance").agg(F.max("d_date")).first()[0]
        assert days == run_date - dt.timedelta(1)
    today = Warehouse(spark, folder, WarehouseConfig(known_only=True)).table("daily_customer_performance")
    assert today.exceptAll(full.table("daily_customer_performance")).count() == 0
    with pytest.raises(ValueError, match="outside the calendar"):
        WarehouseConfig(as_of=dt.date(2025, 7, 1))
