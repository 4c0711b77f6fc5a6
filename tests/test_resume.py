"""A stopped load continues in a new session of a new process."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.sources.storage import list_names

FIRST_RUN = """
import sys
from tidemark import jobs
from tidemark.plans import incremental, refresh
from tidemark.session import build_session
folder, out = sys.argv[1:]
spark = build_session("local[4]", shuffle_partitions=4, extra={
    "spark.ui.enabled": "false", "spark.tidemark.output.dir": out})
incremental.sales_lines_upsert(spark, folder, jobs.output_root(spark, "sales_lines", folder), days_per_step=7, stop_after_steps=3)
refresh.refresh_warehouse(spark, folder, jobs.output_root(spark, "warehouse", folder), stop_after=4)
"""


def test_new_process_keeps_finished_work(spark, warehouses):
    folder, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    subprocess.run([sys.executable, "-c", FIRST_RUN, folder, out], check=True,
                   cwd=os.path.dirname(os.path.dirname(__file__)))
    spark.conf.set("spark.tidemark.output.dir", out)
    try:
        parts = f"{jobs.output_root(spark, 'sales_lines', folder)}"
        before = [name for name in list_names(spark, parts) if name.startswith("part=")]
        assert len(before) == 3
        lines = jobs.sales_lines_upsert(spark, folder)
        assert len(set(list_names(spark, parts)) - {*before, "_manifest"}) == 1
        want = warehouses("sf0.001").table("latest_sales_lines")
        assert lines.count() == want.count() and lines.exceptAll(want).count() == 0
        report = jobs.warehouse_daily_refresh(spark, folder)
        assert report.filter("status = 'kept'").count() == 4
    finally:
        spark.conf.unset("spark.tidemark.output.dir")
