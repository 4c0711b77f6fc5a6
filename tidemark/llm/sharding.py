"""Shards that all match the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source; ordering all
rows by their fractional rank interleaves the sources in proportion, and cutting
that order evenly gives shards whose sizes differ by at most one row and whose
share of each source differs by a few rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import numbered


def stratified_shards(rows: DataFrame, stratum: str, key: str, shards: int, seed: int = 17) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in a shard).

    A null stratum is a stratum of its own.  Repeated rows are all kept, each
    with a slot of its own.  An empty table stays empty.  Columns of ``rows``
    named ``shard`` or ``slot`` are replaced.
    """
    columns = [F.col(c).alias(f"in_{c}") for c in rows.columns if c not in ("shard", "slot")]
    kept = rows.select(*columns, F.col(stratum).alias("stratum"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("shuffle"))
    ranked = numbered(kept, ["stratum", "shuffle", f"in_{key}"])
    strata = ranked.groupBy("stratum").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    same = ranked["stratum"].eqNullSafe(strata["stratum"])
    fraction = ((F.col("position") - F.col("first") + 0.5) / F.col("n")).alias("fraction")
    interleaved = numbered(ranked.join(strata, same).select(*[f"in_{c}" for c in rows.columns if c not in ("shard", "slot")],
                                                            "shuffle", fraction), ["fraction", "shuffle"])
    total = interleaved.count()
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"({total} * shard + {shards - 1}) div {shards}")
    return (interleaved.withColumn("shard", shard).withColumn("slot", F.col("position") - first)
            .select(*[F.col(f"in_{c}").alias(c) for c in rows.columns if c not in ("shard", "slot")],
                    F.col("shard").cast("int"), "slot"))
