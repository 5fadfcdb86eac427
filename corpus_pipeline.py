"""Corpus preprocessing pipeline: filter, remove near-duplicates, mix sources and tokenize.

Each stage takes the session, the previous stage's output, and the table directory. Both
classifiers are trained on the labelled documents in that directory. Every stage processes
untruncated text, returns empty output for empty input, and passes unused columns through
unchanged, including nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import jaccard, jobs, quality, toxicity
from larder.llm.pieces import Tokenizer
from larder.sources.folders import materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold.

    Rows are scored independently, so duplicates get the same result. Null text is scored as empty.
    """
    return docs.filter(
        jobs.fit_toxicity_model(spark, sf_dir).probability("text") < toxicity.THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at or above the quality threshold.

    Rows are scored independently, so duplicates get the same result. Null text is scored as empty.
    """
    return docs.filter(
        jobs.fit_quality_model(spark, sf_dir).probability("text") >= quality.THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Duplicate rows collapse to one. Null or blank text never counts as a near-duplicate and is kept.
    """
    return jaccard.one_per_class(docs, jaccard.similarity_classes(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, keeping only the sampled part of each text.

    A document appears once per time it is sampled. Null is treated as a separate source, duplicate
    rows count once, and documents with no words are dropped.
    """
    mixed_df = jobs.build_standard_mix(docs).documents()
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``.

    Existing columns with those names are overwritten. Null or empty text produces no tokens.
    """
    return (
        Tokenizer.load()
        .encode(docs)
        .drop("text")
        .withColumn("n_tokens", F.size("token_ids"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each output as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs
