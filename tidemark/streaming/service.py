"""Streaming form of the service job: visit-plan exports arrive as files and
the serviced customer-days they govern are emitted batch by batch.

Master data (customers, vendors, routes, bridges, lookups) is fixed for the
run.  Each batch's plan rows are validated and resolved exactly as in the
batch job, turned into serviced customer-days and written as the batch's
own output folder; a replayed batch overwrites its folder, so nothing is
lost or counted twice.  Rows repeated across batches collapse when the
result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.temporal import point_in_time_join
from tidemark.plans.visits import (
    PLAN_COLUMNS, SERVICE_COLUMNS, any_weekday, expand_to_service_days, plan_customer_code,
    serviced_plan_days,
)
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.schemas import VISIT_PLAN_APPEND
from tidemark.sources.storage import list_names, touch


def read_plan_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    return (spark.readStream.schema(VISIT_PLAN_APPEND)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def resolve_plans(wh: Warehouse, plans: DataFrame) -> DataFrame:
    """Validate raw plan rows and attach the relationship valid on their day.

    Both tables grow with the customers, so they are merged and not sent to the driver for each batch."""
    rows = plans.filter(any_weekday()).select(
        plan_customer_code(wh).alias("customer_code"), "routeid", *PLAN_COLUMNS,
        F.col("__export_date").alias("d_date"),
    )
    versions = wh.table("customer_versions").select(
        F.col("customer_code").alias("_c"), F.col("routeid").alias("_r"),
        "__start_date", "__end_date").distinct()
    valid = point_in_time_join(rows, versions.hint("merge"), [("customer_code", "_c"), ("routeid", "_r")],
                               "d_date", how="left_semi").distinct()
    rel = wh.table("bridge_relationship").select(
        F.col("customer_code").alias("_rc"), F.col("route_code").alias("_rr"),
        "rel_code", "customer_code_sid", "vendor_code_sid", "route_code_sid",
        F.col("__start_date").alias("_rs"), F.col("__end_date").alias("_re"),
    )
    return point_in_time_join(valid, rel.hint("merge"), [("customer_code", "_rc"), ("routeid", "_rr")],
                              "d_date", "_rs", "_re")


def service_stream(wh: Warehouse, stream: DataFrame, target_root: str, checkpoint: str):
    """Start the streaming service job; returns the started query."""
    spark = stream.sparkSession

    def emit(batch: DataFrame, epoch_id: int) -> None:
        served = expand_to_service_days(wh, serviced_plan_days(wh, resolve_plans(wh, batch)))
        served.write.mode("overwrite").parquet(f"{target_root}/batch={epoch_id:012d}")
        touch(spark, f"{target_root}/_commits/{epoch_id:012d}")

    return (stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stored_service_days(spark: SparkSession, target_root: str) -> DataFrame | None:
    """The distinct serviced customer-days of every committed batch."""
    done = [n for n in list_names(spark, f"{target_root}/_commits") if not n.startswith(".")]
    if not done:
        return None
    paths = [f"{target_root}/batch={n}" for n in done]
    return spark.read.parquet(*paths).select(*SERVICE_COLUMNS).distinct()
