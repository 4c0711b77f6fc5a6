"""Session settings the warehouse jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution
# (coalesces small shuffle partitions, splits skewed join partitions -- one
# key account holds a large share of the sales lines), UTC dates, and the
# default ANSI mode with explicit try_ parsing where text may be malformed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``checkpoint_dir`` is applied only when the session names none, so a
    cluster's shared checkpoint folder always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        existing = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(existing or checkpoint_dir)
    return spark
