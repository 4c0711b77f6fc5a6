"""The daily refresh: build every warehouse table in dependency order as of a
date, write each, and resume after a stop without redoing finished tables.

Each run date and configuration has tables of its own.  A table is finished when a
marker says so for the present state of the exports, so changed exports or settings
mean new tables.  On a resumed run, finished tables are read back from storage (so
tables that depend on them do not rebuild them) and only the rest are built.  The dense
snapshot can also be rebuilt for a date range alone: only the ``d_date``
partitions of that range are replaced.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.performance import performance_snapshot
from tidemark.plans.warehouse import Warehouse, WarehouseConfig
from tidemark.sources.storage import files_state, path_exists, touch
from tidemark.sources.tables import write_table

# Warehouse tables in dependency order, with their storage layout:
# (name, partition columns, sort columns).
WAREHOUSE_TABLES: list[tuple[str, list[str] | None, list[str] | None]] = [
    ("dim_area", None, None),
    ("dim_region", None, None),
    ("dim_channel", None, None),
    ("dim_channel_group", None, None),
    ("dim_subchannel", None, ["sub_channel_code", "trade_channel_name", "channel_code"]),
    ("dim_ranking", None, None),
    ("dim_sku_group", None, None),
    ("dim_date_sol", None, None),
    ("dim_customer", None, None),
    ("dim_vendor", None, None),
    ("dim_product", None, None),
    ("org_chart_daily", None, None),
    ("dim_asm", None, None),
    ("dim_route", None, None),
    ("dim_tsm", None, None),
    ("dim_sales_rep", None, None),
    ("relationship_customer_route", None, None),
    ("relationship_customer_vendor", None, None),
    ("relationship", None, None),
    ("sales_export_load", ["__export_date"], None),
    ("sales_export_quarantine", None, None),
    ("latest_sales_lines", None, None),
    ("int_sales_settled", None, None),
    ("fact_sales_settled", None, None),
    ("detailed_sales_product", None, None),
    ("buyer_sketches", None, None),
    ("fact_visit_plan", ["d_date"], None),
    ("daily_service_customer", ["d_date"], None),
    ("service_mtd_by_sku_group", None, None),
    ("fact_sales_settled_cumulative", ["cumulative_date"], None),
    ("service_status", None, None),
    ("daily_active_customer", None, None),
    ("daily_achieve_segment", None, None),
    ("daily_achieve_ranking", None, None),
    ("daily_customer_performance", ["d_date"], None),
]

# Column that spreads a large partition value over several writers.
CLUSTER_BY = {
    "sales_export_load": ["order_code"],
    "fact_visit_plan": ["rel_code"],
    "daily_service_customer": ["customer_code"],
    "fact_sales_settled_cumulative": ["rel_code"],
    "daily_customer_performance": ["customer_code"],
}

_REPORT = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("rows", T.LongType(), True),
])


def table_path(target_dir: str, config: WarehouseConfig, name: str) -> str:
    settings = hashlib.sha1(repr(config).encode()).hexdigest()[:12]
    return f"{target_dir.rstrip('/')}/as_of={config.as_of.isoformat()}/settings={settings}/{name}"


def refresh_warehouse(spark: SparkSession, source_dir: str, target_dir: str,
                      config: WarehouseConfig | None = None,
                      stop_after: int | None = None) -> DataFrame:
    """Build and write every warehouse table as of ``config.as_of``.

    Returns one row per table: its path, whether it was ``written`` now or
    ``kept`` from an earlier run, and its row count.  ``stop_after`` stops
    after that many tables have been written, as an interrupted run would.
    """
    wh = Warehouse(spark, source_dir, config)
    exports = files_state(spark, source_dir)
    report = []
    written = 0
    for name, partition_by, sort_by in WAREHOUSE_TABLES:
        path = table_path(target_dir, wh.config, name)
        finished = table_path(target_dir, wh.config, f"_finished/{exports}/{name}")
        if path_exists(spark, finished):
            status = "kept"
        elif stop_after is not None and written >= stop_after:
            report.append((name, path, "pending", None))
            continue
        else:
            write_table(wh.planned(name), path, partition_by, sort_by,
                        cluster_by=CLUSTER_BY.get(name))
            touch(spark, finished)
            written += 1
            status = "written"
        stored = spark.read.parquet(path)
        wh.use_stored(name, stored)
        report.append((name, path, status, stored.count()))
    return spark.createDataFrame(report, _REPORT)


def refresh_snapshot_range(spark: SparkSession, source_dir: str, target_dir: str,
                           first_day: dt.date, last_day: dt.date,
                           config: WarehouseConfig | None = None) -> DataFrame:
    """Rebuild the dense snapshot for ``[first_day, last_day]`` only; other
    days' partitions stay as they are.

    Tables that a refresh has finished for the present exports are read from
    storage, and only sales of the fiscal months touched are summed.
    """
    wh = Warehouse(spark, source_dir, config)
    exports = files_state(spark, source_dir)
    path = table_path(target_dir, wh.config, "daily_customer_performance")
    for name, _, _ in WAREHOUSE_TABLES:
        if path_exists(spark, table_path(target_dir, wh.config, f"_finished/{exports}/{name}")):
            wh.use_stored(name, spark.read.parquet(table_path(target_dir, wh.config, name)))
    first_sale = wh.calendar().filter(F.col("d_date") >= F.lit(first_day)).agg(F.min("month_start")).first()[0]
    wh.use_stored("int_sales_settled", wh.table("int_sales_settled").filter(
        F.col("order_date").between(F.lit(first_sale), F.lit(last_day))))
    snap = performance_snapshot(wh, first_day, last_day)
    (snap.repartitionByRange("d_date", "customer_code").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("d_date").parquet(path))
    return spark.read.parquet(path)
