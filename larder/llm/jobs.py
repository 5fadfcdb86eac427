"""Jobs that run each corpus operator on a table. ``source`` is a folder of ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    extraction,
    jaccard,
    licenses,
    mixing,
    neighbours,
    quality,
    toxicity,
)
from larder.llm.pieces import Tokenizer

FOLDS = 5
QUERY_ID_STRIDE = 100
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def fit_quality_model(spark: SparkSession, source: str) -> quality.QualityModel:
    """Fit the quality classifier on the labelled documents that are not held out."""
    return quality.train(*_read_training_tables(spark, source, "quality"))


def fit_toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents that are not held out."""
    return toxicity.train(*_read_training_tables(spark, source, "toxic"))


def build_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix of 1.5x the word count, with cyclic source weights 3, 1, 2 and up to 2 epochs."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, MIX_SHARE, MAX_EPOCHS)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality; 0.3 or more is predicted good."""
    return _scores(
        fit_quality_model(spark, source).classify(
            read_table(spark, source, "documents")
        )
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity; 0.5 or more is predicted toxic."""
    return _scores(
        fit_toxicity_model(spark, source).classify(
            read_table(spark, source, "documents")
        )
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extraction.default_labeller(spark).extract(
        read_table(spark, source, "pages")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def piece_round_trips(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check whether they decode back to its text."""
    tokenizer = Tokenizer.load(model)
    return tokenizer.encode(read_table(spark, source, "documents")).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").alias("n_tokens"),
        (tokenizer.text("token_ids") == F.coalesce("text", F.lit(""))).alias(
            "round_trips"
        ),
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return neighbours.find_nearest_neighbours(vectors, queries)


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return the near-duplicate cluster id and link count of every document."""
    return jaccard.similarity_classes(read_table(spark, source, "documents")).drop(
        "row_key"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    return build_standard_mix(read_table(spark, source, "documents")).report()


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """List the licence families detected in each document, with the matching paragraphs."""
    docs = read_table(spark, source, "documents")
    return licenses.train(docs).scan(docs).select("doc_id", "licenses", "findings")


def _read_training_tables(
    spark: SparkSession, source: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, source, "labels").filter(~is_held_out())
    labels = labels.select("doc_id", F.col(label_col).alias("label"))
    return read_table(spark, source, "documents"), labels


def _scores(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
