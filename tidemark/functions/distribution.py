"""Helpers that decide how data is distributed: the shared folder and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame

def checkpoint_dir(spark) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def cut_lineage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``df`` and cut its lineage.

    With ``folder`` (a path inside the shared checkpoint folder) the frame is
    written there as Parquet and read back: one job, and later plans get
    column pruning, filter pushdown and real sizes for adaptive execution.
    Without it, a reliable checkpoint into the session's checkpoint folder is
    used.  Both survive the loss of executors, unlike a local checkpoint or a
    cache.  When the session names no checkpoint folder the frame is returned
    unchanged and keeps its full lineage.
    """
    spark = df.sparkSession
    if folder:
        df.write.mode("overwrite").option("compression", "zstd").parquet(folder)
        return spark.read.parquet(folder)
    d = checkpoint_dir(spark)
    if not d:
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return df.checkpoint(eager=True)
