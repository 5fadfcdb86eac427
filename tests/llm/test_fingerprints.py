"""Tests for homomorphic fingerprints."""

import pytest
from pyspark.sql import functions as F

from larder.llm import fingerprints
from larder.llm.fingerprints import (
    LANES,
    subtract_fingerprint,
    from_hex,
    add_fingerprint,
    tanimoto_similarity,
    to_hex,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    collect_by_id,
    make_edge_case_docs,
    get_physical_plan,
    uses_python_workers,
)


def of(*paragraphs):
    return fingerprints.fingerprint(F.lit("\n".join(map(str, paragraphs))))


@pytest.fixture
def values(spark):
    return lambda *columns: spark.range(1).select(F.array(*columns)).first()[0]


def test_fingerprint_depends_on_content_and_multiplicity_but_not_order(values):
    same = values(of("a", "b", "b"), of("b", "", "a\r", "b"))
    different = values(
        of("a", "b"), of("a", "a", "b"), of("a", "b", "B"), of("a b", "b"), of()
    )
    assert same[0] == same[1]
    assert len({tuple(lanes) for lanes in [same[0], *different]}) == 6


def test_adds_and_subtracts_paragraphs_incrementally(values):
    updated = subtract_fingerprint(
        add_fingerprint(of("a", "b", "c"), of("d", "a")), of("b")
    )
    assert values(updated, subtract_fingerprint(of("a"), of("a"))) == values(
        of("a", "c", "d", "a"), of()
    )


def test_lanes_wrap_on_overflow_and_round_trip_through_hex(values):
    max_lanes = F.array_repeat(F.lit(2**31 - 1), LANES)
    assert values(add_fingerprint(max_lanes, max_lanes)) == [[-2] * LANES]
    assert values(
        subtract_fingerprint(add_fingerprint(max_lanes, of("a")), of("a"))
    ) == values(max_lanes)
    assert values(from_hex(to_hex(of("a"))), from_hex(to_hex(max_lanes))) == values(
        of("a"), max_lanes
    )
    assert values(to_hex(F.lit([-(2**31), -1, 0, 171]))) == [
        "80000000ffffffff00000000000000ab"
    ]


def test_tanimoto_similarity_estimates_paragraph_jaccard_similarity(values):
    offsets = (0, 10, 33, 60, 100)
    similarities = values(
        *(tanimoto_similarity(of(*range(100)), of(*range(n, n + 100))) for n in offsets)
    )
    assert similarities == pytest.approx(
        [(100 - n) / (100 + n) for n in offsets], abs=0.12
    )
    assert values(
        tanimoto_similarity(of(), of()),
        tanimoto_similarity(of(), of(1)),
        tanimoto_similarity(of(1), of(1)),
    ) == [1, 0, 1]


def test_sum_of_fingerprints_equals_fingerprint_of_all_paragraphs(spark, values):
    docs = spark.createDataFrame([(1, "a\nb"), (2, "c"), (3, None)], DOCS_SCHEMA)
    aggregated = fingerprints.with_fingerprints(docs).agg(
        fingerprints.sum_fingerprints("fingerprint")
    )
    assert [aggregated.first()[0]] == values(of("c", "b", "a"))


def test_fingerprints_edge_case_rows_without_python_workers_or_shuffle(spark):
    result = fingerprints.with_fingerprints(make_edge_case_docs(spark, "fingerprint"))
    fingerprint_by_id = {
        doc_id: row.fingerprint for doc_id, row in collect_by_id(result).items()
    }
    assert result.count() == 9 and result.limit(0).collect() == []
    assert fingerprint_by_id[0] == fingerprint_by_id[1] == [0] * LANES
    assert len({tuple(lanes) for lanes in fingerprint_by_id.values()}) == 7
    assert not uses_python_workers(result) and "Exchange" not in get_physical_plan(
        result
    )
