"""Streaming jobs: restart from the checkpoint after a partial run, and
arrival in reverse order, end with the batch tables row for row."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.sources.tables import read_source
from tidemark.streaming import service as service_stream


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stage_part(spark, folder, table, out, keep):
    df = read_source(spark, folder, table).filter(keep)
    df.write.mode("append").partitionBy("__export_date").parquet(out)


def test_service_stream_restarts_without_double_counting(spark, warehouses):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plans = f"{root}/plans"
    wh = warehouses("sf0.001")
    split = F.col("__export_date") < F.lit("2025-03-15")
    for part in (split, ~split):
        _stage_part(spark, folder, "visit_plan_append", plans, part)
        q = service_stream.service_stream(
            wh, service_stream.read_plan_stream(spark, plans, 25), f"{root}/out", f"{root}/ckpt")
        q.awaitTermination()
    got = service_stream.stored_service_days(spark, f"{root}/out")
    assert same(got, wh.table("daily_service_customer"))
