"""One function per training-data job, each over the tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import contained_items
from tidemark.llm.exact_search import exact_top_k
from tidemark.llm.filter_audit import audited_filters
from tidemark.llm.importance import resampled
from tidemark.llm.language import identify_language, language_samples
from tidemark.llm.language_model import score_texts
from tidemark.llm.license_scan import license_statements
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import packed_sequences, token_pieces
from tidemark.llm.personal_data import BASE_KINDS, personal_data
from tidemark.llm.sharding import stratified_shards
from tidemark.llm.storage import new_table_path
from tidemark.llm.token_store import read_token_store, write_token_store

END_ID = 1
SEQUENCE_IDS = 4096
SHARDS = 24
# Wording that is always reported, with its license's label.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token pieces, placed in as few sequences of 4,096 ids as possible."""
    pieces = token_pieces(_documents(spark, source_dir), SEQUENCE_IDS, END_ID)
    return packed_sequences(pieces, SEQUENCE_IDS)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_documents(spark, source_dir), width=4, percent=80)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of equal counts and the corpus's mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _documents(spark, source_dir).select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return stratified_shards(rows, "source", "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents' token ids, written as directly addressable codes and read back."""
    folder = new_table_path(spark, "token-ids")
    write_token_store(_documents(spark, source_dir), folder, END_ID)
    return read_token_store(spark, folder)


def _remainder(modulus: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold four fifths of a benchmark item's five-word shingles."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return contained_items(_documents(spark, source_dir), items, width=5, percent=80)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10 probability; a tenth of them is held out from training."""
    return score_texts(_documents(spark, source_dir), _remainder(10) != 0)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, in exact whole-number arithmetic."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(
        "vec_id", F.expr("transform(embedding, x -> case when abs(cast(x as double)) < double('infinity') "
                         "then cast(floor(256 * cast(x as double)) as double) end)").alias("vector"))
    return exact_top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learnt from a sample of two thirds of them."""
    docs = _documents(spark, source_dir)
    held_out = F.coalesce(_remainder(3) == 1, F.lit(True))
    found = identify_language(docs, language_samples(docs.where(~held_out)))
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict matches, and all spans."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return personal_data(_documents(spark, source_dir)).select(
        "doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written(F.concat("base", "added")).alias("spans"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License statements in every document: the places of fixed phrases, and the labels of all signatures.

    ``score`` is the strength of the surest statement, 1 for a phrase, and 0 without any.
    """
    labels = lambda *spans: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{s}.label") for s in spans)))), ",")
    strengths = F.concat("detections.strength", F.when(F.size("phrases") > 0, F.array(F.lit(1.0))).otherwise(F.array(F.lit(0.0))))
    return license_statements(_documents(spark, source_dir), LICENSE_PHRASES).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "detections").alias("labels"), F.array_max(strengths).alias("score"))


def filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove per source, in every order they can run in."""
    return audited_filters(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's words."""
    target = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return resampled(_documents(spark, source_dir), target, percent=10, longest=1)
