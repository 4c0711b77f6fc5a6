"""Documents resampled so that they resemble a target text collection.

Word runs are hashed into a fixed number of buckets.  A bucket's gain is the log
ratio of its frequency in the target and in all documents; a document's weight is
the sum of its features' gains.  Adding a random number of the Gumbel distribution
to each weight and taking the highest sums draws documents without replacement, in
proportion to their importance.

A bucket is a feature's CRC-32.  Distinct features of equal length form a matrix
of bytes, one per row, and the checksums of all rows advance by one column at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import numbered, settled
from tidemark.llm.wordhash import small_batches

# Words are digits, letters and all characters beyond ASCII; A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
# Longer features are rare, and a matrix of few rows and many columns is slow: they are hashed one by one.
MATRIX_COLUMNS = 64
# Features whose values a Python worker keeps, about 150 bytes each.
CACHED_FEATURES = 500_000


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> np.uint32(1) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_TABLE = _crc_table()


def crc32_of_all(features: list[bytes]) -> np.ndarray:
    """The unsigned CRC-32 of each feature, in order."""
    out = np.zeros(len(features), np.uint32)
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    sizes, starts = np.unique(lengths[order], return_index=True)
    for size, places in zip(sizes.tolist(), np.split(order, starts[1:])):
        if size > MATRIX_COLUMNS:
            out[places] = [crc32(features[k]) for k in places]
            continue
        matrix = np.frombuffer(b"".join([features[k] for k in places]), np.uint8).reshape(len(places), size)
        crc = np.full(len(places), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _TABLE[(crc ^ column) & np.uint32(255)] ^ crc >> np.uint32(8)
        out[places] = ~crc
    return out


class FeatureValues:
    """Looks up a value per feature by its bucket, with a bounded cache of features."""

    def __init__(self, values: np.ndarray):
        self.values, self.known = values, {}

    def of(self, texts: list[list[bytes]]) -> list[list[int]]:
        """The values of each text's features."""
        distinct = set().union(*texts)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > CACHED_FEATURES:
            self.known, new = {}, distinct
        if new:
            new = list(new)
            self.known.update(zip(new, self.values[crc32_of_all(new) % np.uint32(len(self.values))].tolist()))
        return [list(map(self.known.__getitem__, features)) for features in texts]


def _features(text: bytes | None, longest: int) -> tuple[int, list[bytes]]:
    """The number of words and all runs of 1 to ``longest`` consecutive ones."""
    words = (text or b"").translate(_FOLD).split()
    longer = (map(b" ".join, zip(*(words[k:] for k in range(n)))) for n in range(2, longest + 1))
    return len(words), [*words, *chain.from_iterable(longer)]


def _featured(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, list[bytes]]]]]:
    """The batch in parts of few texts, so that their words fit in memory, with each text's features."""
    for part in small_batches([batch], rows=100):
        yield part, [_features(text.as_py(), longest) for text in part["text"]]


def _bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Tasks count for themselves; one row per bucket reaches the session.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, counts = FeatureValues(np.arange(buckets)), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, rows in _featured(batch, longest):
                found = places.of([features for _, features in rows])
                counts += np.bincount(np.fromiter(chain.from_iterable(found), np.int64), minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target to corpus frequency, in whole thousandths, one added to every count."""
    all_corpus, all_target, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + buckets) / ((s + 1.0) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resampled(docs: DataFrame, target: DataFrame, percent: int, buckets: int = 10_000, longest: int = 2,
              fewest_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``fewest_words`` words, by likeness to ``target``.

    Per row of ``docs`` (``doc_id``, ``text``): ``n_features``, ``weight``,
    ``score`` and ``rank`` (1 for the highest score; null if not drawn).  Ties
    go to the smaller ``doc_id``.  A null or empty text has no features and
    weight 0, and is never drawn while ``fewest_words`` is positive.  Rows without
    ``doc_id`` share one random number and follow the others in ties; repeated
    rows are drawn one by one.
    """
    gains = bucket_gains(_bucket_counts(docs, buckets, longest), _bucket_counts(target, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = FeatureValues(gains)
        for batch in batches:
            for part, rows in _featured(batch, longest):
                weights = map(sum, values.of([features for _, features in rows]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([n for n, _ in rows], pa.int64()), pa.array([len(f) for _, f in rows], pa.int64()),
                     pa.array(weights, pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    # Kept, as ordering the rows by score reads them twice.
    scored = settled(weighed).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    # Documents that may be drawn come first, so a place below the number to draw is a rank.
    ranked = numbered(scored.withColumn("too_short", F.col("n_words") < fewest_words),
                      [F.col("too_short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    drawn = percent * ranked.where(~F.col("too_short")).count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))
