"""Small file-system helpers over Hadoop's FileSystem (local, HDFS or object
stores alike), and the Parquet table in which incremental jobs keep what survives a stop.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.distribution import cut_lineage


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def files_state(spark: SparkSession, folder: str, besides: str | None = None) -> str:
    """A short text that changes when files directly under ``folder`` (or, for tables
    stored as folders, the files in them) are added, removed or rewritten; the entry
    named ``besides`` does not matter."""
    fs, p = _fs(spark, folder)
    seen = []
    for status in fs.listStatus(p):
        if status.getPath().getName() == besides:
            continue
        content = fs.getContentSummary(status.getPath())
        seen.append((status.getPath().getName(), status.getModificationTime(),
                     content.getLength(), content.getFileCount()))
    return hashlib.sha1(repr(sorted(seen)).encode()).hexdigest()[:12]


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file; fails if another writer has created it."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, False)
    stream.write(bytearray(text.encode()))
    stream.close()


# Parts of one size that are merged into a larger one: of n appended parts, at most
# this many times log(n) are live.
MERGED_AT_ONCE = 8
# Writers that a bucket has at most in a table with ``dealt_by``.
SLICES = 8


class StoredTable:
    """A Parquet table that grows by parts, laid out by a hash of one column.

    Readers follow the newest manifest, which lists the live parts and *marks*: what
    the table has taken in so far, as text keys with a number each.  A part counts once a
    manifest names it, so a stopped write leaves nothing that readers see.
    ``condense`` reduces rows that replace each other (NULL keys too); it must give the same in
    any grouping.  When enough parts of one size are there, they are condensed into one.

    ``dealt_by`` names a second column that is equal in rows that replace each other.  Rows are
    then shuffled once, by bucket and a hash of it (``slice``), and ``condense`` gets both columns
    to group by.

    Replaced parts stay on disk for readers that still use them.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, condense: Callable[[DataFrame], DataFrame],
                 buckets: int = 64, dealt_by: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.key, self.condense, self.dealt_by = key, condense, dealt_by
        self.buckets = self._manifest().get("buckets", buckets)

    def _manifest(self) -> dict:
        names = [n for n in list_names(self.spark, f"{self.root}/_manifest") if n.isdigit()]
        if not names:
            return {"version": 0, "parts": [], "marks": {}}
        return json.loads(_read_text(self.spark, f"{self.root}/_manifest/{max(names)}"))

    def _commit(self, old: dict, parts: list, marks: dict) -> None:
        new = {"version": old["version"] + 1, "buckets": self.buckets, "parts": parts, "marks": marks}
        _create_text(self.spark, f"{self.root}/_manifest/{new['version']:012d}", json.dumps(new))

    def marks(self) -> dict[str, int]:
        return self._manifest()["marks"]

    def bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Condensed rows with their bucket.  Each task holds a slice of a bucket or a few
        buckets, so a large one has several writers."""
        if self.dealt_by:
            rows = df.withColumns({"bucket": self.bucket(), "slice": F.pmod(F.hash(self.dealt_by), F.lit(SLICES))})
            return self.condense(rows.repartition("bucket", "slice")).drop("slice")
        spread = [c for c in df.columns if c != self.key][:2]
        return self.condense(df).withColumn("bucket", self.bucket()).repartitionByRange("bucket", self.key, *spread)

    def _write(self, df: DataFrame) -> str:
        name = f"p{uuid.uuid4().hex}"
        self._laid_out(df).write.partitionBy("bucket").parquet(f"{self.root}/part={name}")
        return name

    def _read(self, parts: list) -> DataFrame | None:
        paths = [f"{self.root}/part={name}" for name, _ in parts]
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("part") if parts else None

    def read(self, keys: DataFrame | None = None) -> DataFrame | None:
        """All rows, or those of ``keys`` (a frame with the key column), from whose buckets
        alone it reads; None before the first part."""
        rows = self._read(self._manifest()["parts"])
        if rows is None:
            return None
        if keys is not None:
            touched = [r[0] for r in keys.select(self.bucket()).distinct().collect()]
            rows = rows.filter(F.col("bucket").isin(touched)).join(keys.select(self.key).distinct(), self.key, "left_semi")
        return self.condense(rows.drop("bucket"))

    def append(self, df: DataFrame, marks: dict[str, int]) -> None:
        """Add rows and record ``marks``.  Nothing happens if all of them are recorded already."""
        old = self._manifest()
        if marks.items() <= old["marks"].items():
            return
        parts = [*old["parts"], [self._write(df), 0]]
        size = 0
        while len(same := [part for part in parts if part[1] == size]) >= MERGED_AT_ONCE:
            merged = [self._write(self._read(same).drop("bucket")), size + 1]
            parts, size = [*(part for part in parts if part[1] != size), merged], size + 1
        self._commit(old, parts, {**old["marks"], **marks})

    def replace(self, df: DataFrame, marks: dict[str, int]) -> None:
        """Put ``df`` in place of all rows and record ``marks``."""
        old = self._manifest()
        self._commit(old, [[self._write(df), 0]], {**old["marks"], **marks})


class DerivedTable:
    """Rows derived per key, of which a refresh rebuilds only the keys whose inputs have changed.

    Stored rows carry the digest of what their key was derived from and the number of the
    refresh that wrote them.  A key's newest refresh counts; a key that has no rows (any more)
    is stored as one row that is not ``present``.  A stopped refresh is repeated as a whole.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.key = key
        self.table = StoredTable(spark, root, key, self._newest, buckets)

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = F.max("refresh").over(Window.partitionBy(self.key))
        return rows.withColumn("_newest", newest).filter(F.col("refresh") == F.col("_newest")).drop("_newest")

    def refresh(self, inputs: DataFrame, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Bring the table up to date and return the keys that were rebuilt.

        ``inputs`` has one row per key with the ``digest`` of its inputs (``input_digest``);
        ``build`` gives the rows of a frame of keys.
        """
        inputs, stored = inputs.select(F.col(self.key).alias("_key"), "digest"), self.table.read()
        if stored is not None:
            known = stored.select(self.key, F.col("digest").alias("_known")).distinct()
            inputs = (inputs.join(known, F.col("_key").eqNullSafe(known[self.key]) & F.col("digest").isNotNull(), "full_outer")
                      .filter(~F.col("digest").eqNullSafe(F.col("_known")))
                      .select(F.when(F.col("digest").isNull(), F.col(self.key)).otherwise(F.col("_key")).alias("_key"), "digest"))
        changed = cut_lineage(inputs)
        keys = changed.select(F.col("_key").alias(self.key))
        if not changed.isEmpty():
            number = self.table.marks().get("refresh", 0) + 1
            built = build(keys).withColumn("present", F.lit(True))
            rows = changed.join(built, F.col("_key").eqNullSafe(built[self.key]), "left").withColumns(
                {self.key: F.col("_key"), "present": F.coalesce("present", F.lit(False)), "refresh": F.lit(number)})
            self.table.append(rows.drop("_key"), {"refresh": number})
        return keys

    def read(self) -> DataFrame | None:
        """The rows of all keys; None before the first refresh."""
        rows = self.table.read()
        return None if rows is None else rows.filter("present").drop("present", "digest", "refresh")


def input_digest(rows: DataFrame, key: str, columns: list[str], name: str = "digest") -> DataFrame:
    """One text per key that is another one as soon as the key's distinct rows differ."""
    texts = F.array_sort(F.collect_set(F.to_json(F.struct(*columns))))
    return rows.groupBy(key).agg(F.sha2(F.concat_ws("\n", texts), 256).alias(name))
