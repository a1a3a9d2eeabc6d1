"""Tests for URL rules on handwritten cases and for the classifier on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.llm.ensembles import TrainingConfig
from tallyhouse.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, make_df, get_physical_plan, rows_of, settings

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "a.org", "/"),
    Rule(ALLOW, "org", "/fr"),
)


def generate_labelled_urls(seed, count):
    rng = Random(seed)

    def generate_example():
        name = generate_text(rng, 1)
        path = generate_text(rng, 2).replace(" ", "/")
        random_hex = rng.randbytes(12).hex()
        return rng.choice(
            [
                (f"https://www.{name}.org/{path}", False),
                (f"http://{name}.com/{path}.html?page=2", False),
                (f"https://www.{name}.top/{path}", True),
                (f"http://{random_hex}.com/{path}", True),
                (f"http://{name}.com/r?a=1&b=2&c=3&id={random_hex}", True),
            ]
        )

    return [generate_example() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    examples = make_df(
        spark,
        LABELLED_SCHEMA,
        [
            *generate_labelled_urls(1, 1500),
            (None, True),
            ("http://unlabelled.org/", None),
        ],
    )
    return train_url_model(examples, TrainingConfig(trees=5, max_rows=1000))


def test_classifies_held_out_urls_without_shuffle(spark, model):
    classified_df = classify_urls(
        make_df(spark, LABELLED_SCHEMA, generate_labelled_urls(2, 500)), model
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 490
    assert "hashpartitioning" not in get_physical_plan(classified_df)


def test_parses_host_and_path_and_applies_rules(spark, model):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?b=/c#d",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://a.org/fr", "a.org", "/fr", "a.org/", BLOCK),
        (
            "x?u=://É.org/fr\n/http://b.net/",
            "É.org",
            "/fr\n/http://b.net/",
            "org/fr",
            ALLOW,
        ),
        (
            f"http://a.net/{'long/' * 50_000}",
            "a.net",
            f"/{'long/' * 50_000}",
            "net/",
            BLOCK,
        ),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None),
        ("http://planet/", "planet", "/", None),
        *[(url, "", "", None) for url in ("example.net/en/", "://", "", None, None)],
    ]
    pages = with_conflicting_columns(
        make_df(spark, "url string", cases), "host", "score", "domain"
    )
    result = collect_records(classify_urls(pages, model, RULES))
    for row, case in zip(result, cases, strict=True):
        model_verdict = BLOCK if row["score"] >= 0.5 else ALLOW
        assert (
            tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
            == (*case, model_verdict)[:5]
        )
    assert preserves_conflicting_columns(result) and {
        row["domain"] for row in result
    } == {"domain"}


def test_empty_tables(spark, model):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    assert rows_of(classify_urls(empty_df, model, RULES)) == []
    classified_df = classify_urls(
        make_df(spark, LABELLED_SCHEMA, generate_labelled_urls(3, 9)),
        train_url_model(empty_df),
    )
    assert set(rows_of(classified_df, "verdict")) == {(ALLOW,)}


def test_suffixes_are_counted_over_all_labelled_urls(spark):
    urls = spark.range(30_000).selectExpr(
        "concat('http://h', id, if(id % 3 = 0, '.top', '.org')) AS url", "id % 3 = 0"
    )
    model = train_url_model(
        urls.toDF("url", "blocked"), TrainingConfig(trees=1, depth=1)
    )
    assert rows_of(model.suffixes["domain"], "domain", "domain_urls") == [
        ("org", 20_000),
        ("top", 10_000),
    ]


def test_verdicts_are_unchanged_without_broadcast_join(spark, model):
    pages = make_df(spark, LABELLED_SCHEMA, generate_labelled_urls(2, 500))
    expected = rows_of(classify_urls(pages, model))
    with settings(spark, LARGE_DATA_CONF):
        classified_df = classify_urls(pages, model)
        assert (
            "Broadcast" not in get_physical_plan(classified_df)
            and rows_of(classified_df) == expected
        )
