"""Stages of the corpus pipeline.

Each takes the session, documents (``doc_id``, ``text``, ``lang``, ... ) and the
folder with the other tables.  All but ``packed`` return the columns they got,
whatever others there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import personal_data
from tidemark.llm.decontaminate import contained_items
from tidemark.llm.jobs import END_ID, SEQUENCE_IDS
from tidemark.llm.language import UNKNOWN, identify_language, language_samples
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import packed_sequences, token_pieces
from tidemark.llm.storage import stored


def _only(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the given ids, its columns unchanged."""
    ids = doc_ids.select(F.col("doc_id").alias("chosen_id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["chosen_id"], how)


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give documents without a label their language, and drop those in none: null, empty
    or without letters.

    The recogniser learns from the labelled documents themselves.  Without any labels
    it cannot name a language, and documents with letters stay as they are.
    """
    samples = language_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, samples, docs.columns).where(F.col("lang_pred") != UNKNOWN)
    named = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.select(*[named if c == "lang" else f"row.{c}" for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates.

    Rows that repeat a kept doc_id stay; rows without doc_id go.
    """
    return _only(docs, near_duplicates(docs).where("kept"), "left_semi")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return _only(docs, contained_items(docs, items), "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind, as in ``<email>``; every document stays.

    A column ``n_chars`` is set to the new text's length.
    """
    field = spark.sparkContext.broadcast(personal_data.trained_field())
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and personal_data.without_personal_data(t, field.value) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    cleaned = docs.mapInArrow(clean, docs.schema)
    if "n_chars" not in docs.columns:
        return cleaned
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", F.when(F.col("text").isNotNull(), length).otherwise(F.col("n_chars")))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces of all documents: their ids, and their place in a training sequence.

    A sequence is its pieces' ``ids`` in the order of ``offset``.
    """
    pieces = stored(token_pieces(docs, SEQUENCE_IDS, END_ID, with_ids=True), "pieces")
    placed = packed_sequences(pieces.drop("ids"), SEQUENCE_IDS)
    # Repeated rows have equal pieces, whose ids are kept once.
    key = ["doc_id", "piece", "ids_crc32"]
    contents = pieces.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.first("ids").alias("ids"))
    same = reduce(lambda a, b: a & b, [placed[c].eqNullSafe(contents[f"_{c}"]) for c in key])
    return placed.join(contents, same).select(*placed.columns, "ids")
