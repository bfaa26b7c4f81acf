"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, as a Parquet table in the shared
checkpoint folder. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import entropy_mixing, jobs, line_frequency, mil_quality, simhash
from adlens.llm.columns import free_names
from adlens.workspace import materialize, read_table, run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and documents that are too short, repetitive or mostly boilerplate."""
    cleaned = line_frequency.clean(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a model learned from the labelled documents takes for bad."""
    model = jobs.quality_model(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    (score,) = free_names(docs, "quality_score")
    return docs.withColumn(score, mil_quality.quality(F.col("text"), model)).where(F.col(score) >= jobs.GOOD_FROM).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    return entropy_mixing.repeat_documents(docs, jobs.source_targets)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens: a row for each piece, with its tokens and its place."""
    return jobs.packed_with_tokens(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result stays in the run's folder."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}-{name.replace(' ', '-')}")
    return docs
