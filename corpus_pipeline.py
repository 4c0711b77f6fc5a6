"""Cleaning and packing a text corpus for training, in stages.

Each stage takes the documents that its predecessor kept and returns documents;
the last returns token pieces with their place in a training sequence.  Between
stages the documents are written as Parquet and read back, so a stage's work is
never repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import stages
from tidemark.llm.storage import stored

STAGES = [
    ("language", stages.known_language),
    ("near_duplicates", stages.one_of_each_group),
    ("decontamination", stages.without_benchmark_items),
    ("personal_data", stages.without_personal_data),
    ("packing", stages.packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name)
    return STAGES[-1][1](spark, docs, source_dir)
