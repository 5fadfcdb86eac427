"""Tests for the corpus jobs and pipeline on the sample tables."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import jobs
from larder.llm.pieces import Tokenizer
from larder.sources.folders import materialized
from tests.llm.corpora import collect_by_id, make_edge_case_docs


def table(data_dir: str, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.set_index(pdf.columns[0])


def run_stages(spark, docs, data_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialized(stage(spark, results[-1], data_dir)))
    return results[1:]


@pytest.mark.parametrize(
    "job, mark, threshold",
    [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, sample, tmp_path, job, mark, threshold
):
    labels = table(sample, "labels")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.index]
    )
    flipped_labels = labels.assign(**{mark: labels[mark] ^ held_out})
    flipped_labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")

    result = job(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert sorted(result.index) == sorted(table(sample, "documents").index)
    assert (result["predicted"] == (result["score"] >= threshold)).all()
    assert (result["held_out"][labels.index] == held_out).all()
    expected = labels[mark][held_out]
    assert (result["predicted"][expected.index] == expected).groupby(
        expected
    ).mean().min() >= 0.95


def test_page_texts_match_article_content(spark, sample):
    rows_by_id = collect_by_id(jobs.page_texts(spark, sample), "page_id")
    for page_id, markup in table(sample, "pages")["html"].items():
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        ]
        article = "\n\n".join(filter(None, blocks))
        assert (rows_by_id[page_id].text, rows_by_id[page_id].n_chars) == (
            article,
            len(article),
        )


def test_embedding_neighbours_meet_recall_target(spark, sample):
    vectors = table(sample, "embeddings")["embedding"].sort_index()
    matrix = np.stack(vectors).astype(float)
    result = jobs.embedding_neighbours(spark, sample).toPandas()
    assert set(result["query_id"]) == {
        vec_id for vec_id in vectors.index if vec_id % 100 == 0
    }
    for query_id, rows in result.groupby("query_id"):
        expected_ids = np.argsort(np.linalg.norm(matrix - matrix[query_id], axis=1))[
            1:11
        ]
        assert len(set(expected_ids) & set(rows["vec_id"])) >= 9


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, sample):
    docs = jobs.read_table(spark, sample, "documents")
    labels = table(sample, "labels")
    *filtered, mixed, encoded = run_stages(spark, docs, sample)
    assert all(df.dtypes == docs.dtypes for df in (*filtered, mixed))

    non_toxic, high_quality, deduped = (
        df.toPandas().set_index("doc_id")["text"] for df in filtered
    )
    assert labels.query("toxic == 0").index.isin(non_toxic.index).mean() > 0.99
    assert (
        labels.query("toxic == 0 and quality == 1")
        .index.isin(high_quality.index)
        .mean()
        > 0.99
    )
    assert (
        labels.query("toxic == 1 or quality == 0").index.isin(high_quality.index).mean()
        < 0.02
    )
    assert (
        deduped.is_unique
        and 0.9 * high_quality.nunique() < len(deduped) < high_quality.nunique()
    )

    mixed_rows = mixed.collect()
    word_count = sum(len(row.text.split()) for row in mixed_rows)
    assert word_count == pytest.approx(
        1.5 * deduped.str.split().str.len().sum(), abs=10
    )
    decoded = Tokenizer.load().decode(encoded).select(*docs.columns)
    assert Counter(decoded.collect()) == Counter(mixed_rows)


def test_pipeline_handles_edge_case_rows_and_preserves_extra_columns(spark, sample):
    docs = make_edge_case_docs(
        spark, "source", "score", "class_id", "row_key", "size", "token_ids"
    )
    *_, mixed, encoded = run_stages(spark, docs, sample)
    assert mixed.columns == [*docs.columns, "n_chars"]
    assert {row.doc_id for row in encoded.collect()} == {3, 4, 5, 6, None}
    assert (
        encoded.where("score = 'x' AND size = 'x' AND n_tokens > 0").count()
        == mixed.count()
    )


def test_pipeline_handles_empty_input(spark, sample, tmp_path):
    for name in "documents", "labels":
        empty_df = jobs.read_table(spark, sample, name).where(F.lit(False))
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
