"""Tests for license detection."""

import pytest

from larder.llm import licenses
from larder.llm.license_texts import TEMPLATES
from tests.llm.corpora import (
    DOCS_SCHEMA,
    collect_by_id,
    make_edge_case_docs,
    get_physical_plan,
    prose,
    uses_python_workers,
)


@pytest.fixture(scope="module")
def model(spark):
    texts = [f"the {prose(n, 20)} of this\n{prose(-n, 9)}" for n in range(300)]
    texts += ["Released under the MIT License."] * 30
    return licenses.train(
        spark.createDataFrame(list(enumerate([*texts, None, ""])), DOCS_SCHEMA)
    )


def scan_texts(spark, model, texts):
    rows_by_id = collect_by_id(
        model.scan(spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA))
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_detects_license_family_of_every_template(spark, model):
    cases = {text: [family] for family, texts in TEMPLATES.items() for text in texts}
    assert {
        row.text: row.licenses for row in scan_texts(spark, model, list(cases))
    } == cases


def test_detects_held_out_notices_and_ignores_incidental_mentions(spark, model):
    # These notices and copyright holders are fictional.
    cases = {
        "THIS CODE IS RELEASED UNDER THE MIT LICENSE, see the file COPYING": ["mit"],
        "Our tools are licensed under the GNU General Public License, version 2.": [
            "gpl"
        ],
        "Copyright 2031 Nobody & Sons. All Rights Reserved": ["proprietary"],
        "Photos are licensed under CC BY-NC 3.0": ["cc-by-nc"],
        f"{prose(1)} Licensed under the Apache License, Version 2.0 {prose(2)}": [
            "apache"
        ],
        "He lost his license under a bridge near MIT.": [],
        "The general public has rights.": [],
        prose(3, 500): [],
    }
    assert {
        row.text: row.licenses for row in scan_texts(spark, model, list(cases))
    } == cases


def test_findings_report_paragraph_indexes_throughout_long_document(spark, model):
    notice = "Released under the MIT License."
    lines = [
        "All rights reserved.",
        *(prose(n, 8) for n in range(5000)),
        notice,
        notice,
    ]
    (row,) = scan_texts(spark, model, ["\n".join(lines)])
    assert row.licenses == ["mit", "proprietary"]
    confirmed = [finding for finding in row.findings if finding.confirmed]
    assert [finding.paragraph for finding in confirmed] == [0, 5001, 5002]
    assert all(
        finding.probability > 0.9 and finding.similarity == 1 for finding in confirmed
    )


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    (row,) = scan_texts(
        spark, model, ["apache licensed 0 version license 2 under spdx identifier"]
    )
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("apache", False)
    ]
    assert row.licenses == []


def test_scans_edge_case_rows_without_python_workers_or_shuffle(spark, model):
    result = model.scan(make_edge_case_docs(spark, "findings", "licenses", "margins"))
    assert [row.licenses for row in result.collect()] == [[]] * 9
    assert not uses_python_workers(result) and "Exchange" not in get_physical_plan(
        result
    )


def test_trains_on_templates_alone_when_corpus_is_empty(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    model = licenses.train(docs)
    assert model.scan(docs).collect() == []
    rows = scan_texts(spark, model, ["Licensed under the ISC License.", prose(1)])
    assert [row.licenses for row in rows] == [["isc"], []]
