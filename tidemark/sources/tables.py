"""Reading raw exports and writing warehouse tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    """Location of one raw export: a Parquet file or a directory of Parquet files."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw export with its declared schema (no inference)."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(source_path(source_dir, name))


def known_before(df: DataFrame, name: str, day: dt.date) -> DataFrame:
    """The rows of export ``name`` as they were known on the morning of ``day``.

    Daily exports count up to the day before.  Master-data versions count if they
    had started, and one that ended later was still open.  Other tables have no
    history and count whole.
    """
    if "__export_date" in df.columns:
        return df.filter(F.col("__export_date") < F.lit(day))
    if name == "user_changelog":
        ended = F.when(F.col("__end_date") < F.lit(day), F.col("__end_date"))
        return df.filter(F.col("__start_date") < F.lit(day)).withColumn("__end_date", ended)
    return df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] | None = None,
    sort_by: list[str] | tuple[str, ...] | None = None,
    mode: str = "overwrite",
    cluster_by: list[str] | tuple[str, ...] | None = None,
) -> None:
    """Store a warehouse table as Parquet.

    Partitioned tables are range-partitioned by their partition columns and
    then ``cluster_by``: each task holds a contiguous slice, so a partition
    value is written by as many tasks as its size needs (not one task per
    day) and each task writes few files.  The writer has to sort each slice by day
    anyway; ``cluster_by`` takes part, as like rows next to each other take less space.
    ``sort_by`` orders the table globally (range-partitioned, no single-task sort).
    """
    out = df
    if sort_by:
        out = out.orderBy(*sort_by)
    elif partition_by:
        order = [*partition_by, *(cluster_by or [])]
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    # The whole table is replaced, also partitions that it no longer has.
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
