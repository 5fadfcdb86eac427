"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm import mixing
from tests.llm.corpora import collect_by_id, make_edge_case_docs, uses_python_workers

SCHEMA = "doc_id long, source string, text string"
SOURCE_SIZES = {"B": 400, "a": 6000, "é": 2000, None: 1600}
OPTIONS = {"share": 1.5, "block_words": 32, "shard_blocks": 100}


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents of 30 or 70 words, where each word encodes its document ID and position."""
    sources = [
        source for source, size in SOURCE_SIZES.items() for _ in range(size // 50)
    ]
    rows = [
        (
            doc_id,
            source,
            "\n".join(f"{doc_id}:{pos}" for pos in range(70 if doc_id % 2 else 30)),
        )
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def weights(docs):
    return mixing.assign_cyclic_weights(docs, [3, 1, 2])


@pytest.fixture(scope="module")
def mix(docs, weights):
    return mixing.mix_sources(docs, weights, **OPTIONS)


@pytest.fixture(scope="module")
def report(mix):
    return collect_by_id(mix.report())


@pytest.fixture(scope="module")
def blocks(mix):
    return mix.blocks().orderBy("shard", "slot").collect()


def test_weights_cycle_in_code_point_order_with_nulls_last(weights):
    assert dict(weights.collect()) == {"B": 3, "a": 1, "é": 2, None: 3}


def test_sources_meet_targets_and_excess_is_redistributed(report):
    targets = {"B": 800, "a": 7000, "é": 4000, None: 3200}
    words_by_source = Counter()
    for row in report.values():
        words_by_source[row.source] += row.taken
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[row.source],
            targets[row.source],
        )
        assert row.size <= row.taken <= 2 * row.size
    assert words_by_source == targets


def test_blocks_are_packed_and_match_reported_word_counts(report, blocks):
    assert [(row.shard, row.slot) for row in blocks] == [
        divmod(n, 100) for n in range(len(blocks))
    ]
    partial_blocks = Counter(
        (row.source, len(row.words)) for row in blocks if len(row.words) != 32
    )
    assert partial_blocks == {
        ("B", 16): 2,
        ("é", 16): 2,
        ("a", 16): 1,
        ("a", 1000 % 32): 1,
    }
    words_by_doc = Counter(
        int(word.split(":")[0]) for row in blocks for word in row.words
    )
    assert words_by_doc == {doc_id: row.taken for doc_id, row in report.items()}


def test_shards_sample_sources_near_target_proportions(blocks):
    counts = Counter(row.shard for row in blocks if row.source == "a" and row.shard < 4)
    assert (
        all(32 <= count <= 62 for count in counts.values())
        and len(set(counts.values())) > 1
    )


def test_next_epoch_starts_only_after_source_is_exhausted(mix):
    shard_ranges = (
        mix.spans.filter("source = 'a'")
        .groupBy("epoch")
        .agg(F.min("shard"), F.max("shard"))
    )
    first_epoch, second_epoch = sorted(shard_ranges.collect())
    assert first_epoch[2] <= second_epoch[1]


def test_mixed_documents_and_blocks_contain_same_words(docs, mix, blocks):
    mixed = mix.documents()
    assert mixed.dtypes == docs.dtypes and not uses_python_workers(mixed)
    word_counts = Counter(word for row in mixed.collect() for word in row.text.split())
    assert word_counts == Counter(word for row in blocks for word in row.words)


def test_mix_is_invariant_to_partitioning_and_duplicate_rows(docs, weights, report):
    repartitioned_mix = mixing.mix_sources(
        docs.union(docs).repartition(7), weights, **OPTIONS
    )
    assert collect_by_id(repartitioned_mix.report()) == report


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_indexes_are_permuted(spark, size):
    permuted = spark.range(size).select(
        mixing.permute_index(F.col("id"), F.lit(size), F.lit(5))
    )
    indexes = [row[0] for row in permuted.collect()]
    assert sorted(indexes) == list(range(size))
    assert size < 3 or sum(a + 1 == b for a, b in zip(indexes, indexes[1:])) < 6


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    docs = make_edge_case_docs(spark, "size", "document", "row", "spans")
    docs = docs.withColumn("source", F.when(F.col("doc_id") == 3, "unweighted"))
    weights = spark.createDataFrame(
        [(None, 1.0), ("absent", 9.0)], "source string, weight double"
    )
    mix = mixing.mix_sources(docs, weights, share=5)
    actual = {
        doc_id: (row.size, row.taken)
        for doc_id, row in collect_by_id(mix.report()).items()
    }
    sizes = {0: 0, 1: 0, 2: 0, 4: 4, 5: 120_000, 6: 60, None: 60}
    assert actual == {doc_id: (size, 2 * size) for doc_id, size in sizes.items()} | {
        3: (1, 0)
    }
    eligible_rows = docs.filter("doc_id IS NULL OR doc_id > 3").distinct().collect()
    assert Counter(mix.documents().collect()) == Counter(eligible_rows * 2)


def test_empty_input_returns_empty_mix(docs, weights):
    mix = mixing.mix_sources(docs.limit(0), weights)
    assert (
        mix.report().collect()
        == mix.blocks().collect()
        == mix.documents().collect()
        == []
    )
