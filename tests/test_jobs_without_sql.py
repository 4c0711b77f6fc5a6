"""Jobs whose result is not fixed row for row: approximate aggregates, the
random audit sample, the forecast and the clustering, plus the incremental
loads and the resumable refresh checked against the batch tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import math
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators.fiscal import FiscalSpec
from tidemark.plans import Warehouse, WarehouseConfig
from tidemark.plans.refresh import WAREHOUSE_TABLES, refresh_snapshot_range, refresh_warehouse, table_path
from tidemark.plans.reports import SALES_BY_CHANNEL, SALES_BY_VERSION, approx_buyers_between, bridged_with_version
from tidemark.plans.performance import PERFORMANCE_CTES
from tidemark.plans.reference_sql import with_ctes
from tidemark.sources.storage import StoredTable


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_buyers_within_ten_percent(warehouses, duck):
    got = {(r[0], r[1]): r[2] for r in
           warehouses("sf0.01").table("approx_distinct_buyers_by_region_day").collect()}
    sql = with_ctes(PERFORMANCE_CTES + [("sales_by_version", SALES_BY_VERSION)], """
        SELECT order_date, region_code, count(DISTINCT customer_code) FROM sales_by_version
        GROUP BY ALL""")
    exact = {(r[0], r[1]): r[2] for r in duck("sf0.01").execute(sql).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.1 * n


def test_buyers_of_longer_periods_come_from_daily_sketches(warehouses):
    wh = warehouses("sf0.01")
    first, last = dt.date(2025, 2, 10), dt.date(2025, 4, 20)
    months = {r.d_date: (r.year, r.month) for r in wh.calendar().collect()}
    in_range, by_month = {}, {}
    for r in bridged_with_version(wh).select("region_code", "customer_code", "order_date").distinct().collect():
        if r.order_date and first <= r.order_date <= last:
            in_range.setdefault(r.region_code, set()).add(r.customer_code)
        if r.order_date in months:
            by_month.setdefault((*months[r.order_date], r.region_code), set()).add(r.customer_code)
    for got, want in (({r[0]: r[1] for r in approx_buyers_between(wh, first, last).collect()}, in_range),
                      ({tuple(r)[:3]: r[3] for r in wh.table("approx_distinct_buyers_by_region_month").collect()}, by_month)):
        assert set(got) == set(want) and all(abs(got[k] - len(codes)) <= 0.1 * len(codes) for k, codes in want.items())


def test_approx_quantiles_within_one_percent_rank(warehouses, duck):
    got = warehouses("sf0.01").table("approx_order_value_quantiles").collect()
    sql = with_ctes(PERFORMANCE_CTES + [("sales_by_version", SALES_BY_VERSION),
                                        ("sales_by_channel", SALES_BY_CHANNEL)], """
        SELECT c.year, c.month, s.channel_code, CAST(sum(s.nsr) AS DOUBLE) AS v
        FROM sales_by_channel s JOIN calendar c ON c.d_date = s.order_date
        GROUP BY c.year, c.month, s.channel_code, s.order_no""")
    values: dict = {}
    for y, m, ch, v in duck("sf0.01").execute(sql).fetchall():
        values.setdefault((y, m, ch), []).append(v)
    assert {(r["year"], r["month"], r["channel_code"]) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r["year"], r["month"], r["channel_code"])])
        n = len(vs)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(v < est for v in vs)
            at_most = sum(v <= est for v in vs)
            assert below <= math.ceil((q + 0.01) * n) and at_most >= math.floor((q - 0.01) * n)


def test_audit_sample_sizes_membership_and_seed(spark, warehouses):
    wh = warehouses("sf0.01")
    sample = wh.table("sampled_sales_audit")
    lines = wh.table("latest_sales_lines")
    cal = wh.calendar().select("d_date", "year", "month")
    strata = lines.join(cal, lines["order_date"] == cal["d_date"]).groupBy(
        "vendor_code", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    drawn = sample.groupBy("vendor_code", "year", "month").agg(F.count(F.lit(1)).alias("k"))
    for r in strata.join(drawn, ["vendor_code", "year", "month"], "left").collect():
        assert r["k"] == math.ceil(0.01 * r["n"])
    key = ["customer_code", "vendor_code", "order_code", "sku_code", "isgift", "quantity_sold"]
    assert sample.select(*key).distinct().count() == sample.count()
    assert sample.join(lines, key, "left_anti").count() == 0
    again = Warehouse(spark, data_dir("sf0.01")).table("sampled_sales_audit")
    assert same(sample, again)


def test_forecast_beats_last_month_on_held_out_months(warehouses):
    f = warehouses("sf0.01").table("month_end_active_forecast").filter(F.col("month") > 1)
    rows = f.collect()
    assert rows
    acc = sum(r["predicted_active"] == r["actual_active"] for r in rows) / len(rows)
    naive = sum(r["prev_month_active"] == r["actual_active"] for r in rows) / len(rows)
    assert acc > 0.75 and acc >= naive


def test_mix_clusters_cover_every_buyer(warehouses):
    wh = warehouses("sf0.01")
    clusters = wh.table("customer_mix_clusters")
    buyers = wh.table("bridged_sales").filter(F.col("quantity") > 0).select(
        "customer_code").distinct()
    assert clusters.count() == buyers.count() == clusters.select("customer_code").distinct().count()
    shares = [c for c in clusters.columns if c.startswith("share_")]
    for r in clusters.collect():
        assert 0 <= r["cluster"] < 4
        assert abs(sum(r[c] for c in shares) - 1.0) < 1e-9


def test_refresh_resumes_without_redoing_tables(spark, warehouses, monkeypatch):
    folder = data_dir("sf0.001")
    target = scratch()
    first = {r["table_name"]: r["status"] for r in
             refresh_warehouse(spark, folder, target, stop_after=5).collect()}
    assert list(first.values()).count("written") == 5
    second = {r["table_name"]: (r["status"], r["rows"]) for r in
              refresh_warehouse(spark, folder, target).collect()}
    assert [second[n][0] for n, _, _ in WAREHOUSE_TABLES[:5]] == ["kept"] * 5
    assert all(s == "written" for n, (s, _) in second.items() if first[n] == "pending")
    wh = warehouses("sf0.001")
    for name in ("dim_customer", "relationship", "int_sales_settled",
                 "daily_customer_performance"):
        assert second[name][1] == wh.table(name).count()
    path = table_path(target, wh.config, "daily_customer_performance")
    before = spark.read.parquet(path)
    snapshot = before.select(*wh.table("daily_customer_performance").columns)
    assert same(snapshot, wh.table("daily_customer_performance"))
    kept = before.filter(F.col("d_date") < F.lit(dt.date(2025, 3, 1))).count()
    read = []
    source = Warehouse.source
    monkeypatch.setattr(Warehouse, "source", lambda wh, name: read.append(name) or source(wh, name))
    after = refresh_snapshot_range(spark, folder, target, dt.date(2025, 3, 1),
                                   dt.date(2025, 3, 31))
    assert read == ["user_changelog"]  # all else comes from the stored tables
    assert after.filter(F.col("d_date") < F.lit(dt.date(2025, 3, 1))).count() == kept
    assert same(after.select(*snapshot.columns), wh.table("daily_customer_performance"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_compaction_matches_brute_force(warehouses, scale):
    wh = warehouses(scale)
    attrs = ["customer_name", "sub_channel_code", "ranking_code", "region_code", "isactive"]
    versions = wh.table("dim_customer").select(
        "customer_code", *attrs, "__start_date", "__end_date").collect()
    by_code: dict = {}
    for r in versions:
        by_code.setdefault(r["customer_code"], []).append(r)
    want = []
    for code, rows in by_code.items():
        rows.sort(key=lambda r: (r["__start_date"], r["__end_date"],
                                 tuple((r[a] is not None, r[a] or "") for a in attrs)))
        island = None
        for r in rows:
            a = tuple(r[x] for x in attrs)
            if island and island[0] == a and r["__start_date"] <= island[2] + dt.timedelta(days=1):
                island[2] = max(island[2], r["__end_date"])
                island[3] += 1
            else:
                if island:
                    want.append((code, *island[0], island[1], island[2], island[3]))
                island = [a, r["__start_date"], r["__end_date"], 1]
        want.append((code, *island[0], island[1], island[2], island[3]))
    got = [tuple(r) for r in wh.table("customer_version_compaction").collect()]
    assert Counter(got) == Counter(want)
    assert sum(r[-1] for r in got) == wh.table("dim_customer").count()


def test_stored_table_merges_parts_and_reads_single_buckets(spark):
    newest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    table = StoredTable(spark, scratch(), "k", newest, buckets=4)
    assert table.read() is None
    for n in range(20):
        table.append(spark.createDataFrame([(f"c{i}", n) for i in range(n % 3, 9)], "k string, v int"), {"batch": n})
        table.append(spark.createDataFrame([("c0", 99)], "k string, v int"), {"batch": n})
    assert table.marks() == {"batch": 19}
    assert dict(table.read().collect()) == {**{f"c{i}": 19 for i in range(1, 9)}, "c0": 18}
    one = table.read(spark.createDataFrame([("c3",), ("unknown",)], "k string"))
    assert [tuple(r) for r in one.collect()] == [("c3", 19)]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert all("bucket" in filters for filters in re.findall(r"PartitionFilters: (.*), PushedFilters", plan))
    live = {path.split("/part=")[1].split("/")[0] for path in table.read().inputFiles()}
    assert len(live) == 20 % 8 + 20 // 8


def test_every_bridged_sale_counts_once_in_reports(warehouses):
    """Totals against the settled lines themselves, where customer versions share bridge codes."""
    wh = warehouses("odd")
    covered = {r[0] for r in wh.table("relationship_customer_vendor").select("rel_customer_vendor_code").collect()}
    months = {r.d_date: (r.year, r.month) for r in wh.calendar().collect()}
    want = Counter()
    for r in wh.table("int_sales_settled").collect():
        if r.rel_customer_vendor_code in covered and r.order_date in months:
            want[months[r.order_date]] += r.nsr
    rollup = wh.table("sales_rollup_area_region").filter("level = 'all'").collect()
    assert {(r.year, r.month): r.nsr for r in rollup} == want
    by_region = Counter()
    for r in wh.table("monthly_sales_by_region_channel").filter("channel_code is null").collect():
        by_region[r.year, r.month] += r.nsr
    assert all(by_region[m] <= want[m] for m in want)


def test_refresh_keeps_tables_of_other_settings_apart(spark):
    folder, target, paths = data_dir("sf0.001"), scratch(), set()
    for config in (WarehouseConfig(), WarehouseConfig(fiscal=FiscalSpec(n_months=7))):
        report = refresh_warehouse(spark, folder, target, config, stop_after=2).collect()
        assert [r.status for r in report[:2]] == ["written"] * 2
        paths.add(report[0].path)
    assert len(paths) == 2
