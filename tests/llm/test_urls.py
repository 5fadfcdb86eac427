"""URL rules and the URL classifier."""

import random
from itertools import product

import pytest

from larder.llm import urls
from larder.llm.urls import ALLOW, BLOCK, Rule
from tests.llm.corpora import (
    collect_by_id,
    get_physical_plan,
    uses_python_workers,
    words,
)

LABELLED_URLS_SCHEMA = "url string, label int"
RULES_SCHEMA = "verdict string, host string, path string"


def made_up_url(n: int) -> tuple[str, int]:
    name, page = words(n, 2)
    host, path = [
        (f"{name}-casino", page),
        (name, f"pills/{page}"),
        *[(name, page)] * 3,
    ][n % 5]
    return f"https://{host}.example.org/{path}", int(n % 5 < 2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(made_up_url, [0, *range(300)]), (None, 1), ("https://a.test/", None)]
    return urls.train(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA))


def classify_urls(spark, model, page_urls, rules=()):
    pages_df = spark.createDataFrame(
        list(enumerate(page_urls)), "page_id long, url string"
    )
    rows_by_id = collect_by_id(
        model.judge(pages_df.selectExpr("*", "1 AS host", "2 AS rule"), rules),
        "page_id",
    )
    return [rows_by_id[n] for n in range(len(page_urls))]


def test_classifies_held_out_urls_without_python_workers_or_shuffle(spark, model):
    result_df = model.judge(
        spark.createDataFrame(
            list(map(made_up_url, range(300, 500))), LABELLED_URLS_SCHEMA
        )
    )
    assert all((row.verdict == BLOCK) == row.label for row in result_df.collect())
    assert not uses_python_workers(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )


def test_parses_host_and_path_from_edge_case_urls(spark, model):
    cases = {
        "HTTP://WWW.Éx.COM:80/A/b?c/d#e": ("www.Éx.com:80", "/A/b"),
        "x://a.test?next=http://b.test/c": ("a.test", ""),
        "://a.test#/b": ("a.test", ""),
        "file:///line\nbreak": ("", "/line\nbreak"),
        "https://a.test/" + "é" * 100_000: ("a.test", "/" + "é" * 100_000),
        "a.test/b": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    rows = classify_urls(spark, model, [*cases, None])
    assert [(row.host, row.path) for row in rows] == [*cases.values(), ("", "")]
    assert {(row.rule, row.verdict) for row in rows} == {(None, ALLOW)}


def test_longest_matching_rule_overrides_classifier(spark, model):
    rules = [
        Rule(ALLOW, "org"),
        Rule(BLOCK, "example.org", "/en/"),
        Rule(ALLOW, "www.example.org", "/en/"),
        Rule(ALLOW, "tie.test"),
        Rule(BLOCK, "tie.test"),
    ]
    cases = {
        "http://x-casino.example.org/de/": ("org/", ALLOW),
        "http://example.org/en/1": ("example.org/en/", BLOCK),
        "http://a.WWW.example.org/en/": ("www.example.org/en/", ALLOW),
        "http://anexample.org/en/": ("org/", ALLOW),
        "http://example.org/EN/": ("org/", ALLOW),
        "http://x-casino.example.org": (None, BLOCK),
        "http://tie.test/": ("tie.test/", BLOCK),
    }
    rows = classify_urls(spark, model, list(cases), rules)
    assert [(row.rule, row.verdict) for row in rows] == list(cases.values())
    with pytest.raises(ValueError, match="deny"):
        classify_urls(spark, model, [], [Rule("deny", "org")])


def test_rules_dataframe_and_list_give_same_results(spark, model):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "ba", ""], repeat=n)
    ]
    paths = ["", "/", "/é", "/é/", "/é/x", "/x"]
    rules = [
        Rule(*map(rng.choice, [(ALLOW, BLOCK), hosts[1:], paths])) for _ in range(80)
    ]
    page_urls = [
        f"x://{subdomain}{host}{path}"
        for subdomain, host, path in product(["", "w."], hosts, paths)
    ]
    page_urls += [None, page_urls[0], "x://" + "a." * 20_000 + "ba/x"]
    rows = classify_urls(
        spark, model, page_urls, spark.createDataFrame(rules * 2, RULES_SCHEMA)
    )
    assert rows == classify_urls(spark, model, page_urls, rules)
    assert len({row.rule for row in rows}) > 30


def test_rules_dataframe_edge_cases(spark, model):
    rules_df = spark.createDataFrame(
        [(BLOCK, "A.Test", None), (BLOCK, None, "/")], RULES_SCHEMA
    )
    rows = classify_urls(spark, model, ["x://w.a.test", "x://b.test/"], rules_df)
    assert [(row.rule, row.verdict) for row in rows] == [
        ("a.test", BLOCK),
        (None, ALLOW),
    ]
    assert [
        row.rule
        for row in classify_urls(spark, model, ["x://a.test/"], rules_df.limit(0))
    ] == [None]
    with pytest.raises(ValueError, match="None"):
        classify_urls(
            spark, model, [], spark.createDataFrame([(None, "org", "/")], RULES_SCHEMA)
        )


def test_empty_training_set_defaults_to_allow(spark):
    empty_model = urls.train(spark.createDataFrame([], LABELLED_URLS_SCHEMA))
    assert [
        (row.score, row.verdict)
        for row in classify_urls(spark, empty_model, ["a://b/"])
    ] == [(0.5, ALLOW)]
    assert classify_urls(spark, empty_model, []) == []
