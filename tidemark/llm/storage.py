"""The folder all executors share, and what is kept there between steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a session that runs in a single process may leave it unset; it then
    gets a new temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local["):
                raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where it outlives executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back."""
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_table_path(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def numbered(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """``df`` with the place of each row, from 0, in the total order of ``order``.

    Rows are range-partitioned and numbered inside their partition; only one
    count per partition passes through the driver.  Rows equal in ``order``
    follow each other in any order.
    """
    spark = df.sparkSession
    placed = settled(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, 33)
    counts = placed.groupBy(part.alias("part")).count().collect()
    starts, total = [], 0
    for row in sorted(counts):
        starts.append((row["part"], total - (row["part"] << 33)))
        total += row["count"]
    shifts = spark.createDataFrame(starts, "_part long, _shift long")
    return (placed.join(F.broadcast(shifts), part == F.col("_part"))
            .withColumn(name, F.col(name) + F.col("_shift")).drop("_part", "_shift"))
