"""Tests for secret scanning on held-out files. All credentials are synthetic test data."""

from __future__ import annotations

import re
import string
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.ensembles import Ensemble, TrainingConfig
from tallyhouse.llm.secret_scan import (
    DICTIONARY,
    SecretModel,
    candidate_secrets,
    find_secrets,
    train_secret_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df, get_physical_plan, rows_of

FILES_SCHEMA = "doc_id bigint, text string, source string"
ACCEPT_ALL_MODEL = SecretModel(Ensemble("0.5D"), DICTIONARY)


def generate_files(seed, count):
    """Yield files where even ids contain a secret and odd ids have a benign keyword, value or path."""
    rng = Random(seed)
    for doc_id in range(count):
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(12, 40))
        )
        negatives = [
            (f"checksum = {value}", "app/.env"),
            (
                f"password = {rng.choice(['your_password_here', 'changeme_example', 'settings.secret'])}",
                "app/.env",
            ),
            (f"password = {value}", "tests/fixtures.py"),
        ]
        line, path = (
            rng.choice(negatives) if doc_id % 2 else (f"password = {value}", "app/.env")
        )
        yield doc_id, f"{generate_text(rng, 5)}\n{line}\n{generate_text(rng, 5)}", path


@pytest.fixture(scope="module")
def findings(spark):
    return candidate_secrets(
        make_df(spark, FILES_SCHEMA, generate_files(1, 1000))
    ).withColumn("is_secret", col("doc_id") % 2 == 0)


def test_model_filters_false_positives_in_held_out_files(spark, findings):
    model = train_secret_model(findings, training=TrainingConfig(trees=15, depth=7))
    secrets_df = find_secrets(
        make_df(spark, FILES_SCHEMA, generate_files(2, 400)), model
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(secrets_df))
    assert (
        len(
            {doc_id for (doc_id,) in rows_of(secrets_df, "doc_id")}
            ^ set(range(0, 400, 2))
        )
        <= 8
    )


def test_detects_each_format_once_with_correct_offsets(spark):
    cases = [
        (
            "private_key",
            "é ",
            "-----BEGIN EC PRIVATE KEY-----\n"
            + "A1" * 32
            + "\n-----END EC PRIVATE KEY-----",
            "\n",
        ),
        ("cloud_key", "🙂 key=", "AKIA" + "Q7" * 8, ""),
        ("service_token", 'token: "', "ghp_" + "a1" * 18, '"'),
        ("web_token", "Bearer ", ".".join(["eyJ" + "a1" * 9] * 3), " x"),
        ("url_password", "postgres://app:", "made-up", "@db.example.com/main"),
        ("assigned_value", "\x01pwd = '", "m4de!up", "';"),
        ("random_token", "use ", "a1B2" * 6, "."),
    ]
    docs = make_df(
        spark,
        FILES_SCHEMA,
        [(doc_id, "".join(case[1:]), None) for doc_id, case in enumerate(cases)],
    )
    expected = [
        (
            doc_id,
            kind,
            len(prefix),
            len(prefix + value),
            0.5,
            value[: min(4, len(value) // 4)] + "****",
        )
        for doc_id, (kind, prefix, value, _) in enumerate(cases)
    ]
    assert rows_of(find_secrets(docs, ACCEPT_ALL_MODEL)) == expected


def test_handles_edge_case_rows_and_long_texts(spark):
    long_texts = [
        "a1" * 150_000,
        "a" * 300_000 + " 1",
        ": " * 150_000,
        "é key=m4de!up " * 5000,
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(long_texts, start=20),
        *[(None, "key=m4de!up")] * 3,
    ]
    docs = with_conflicting_columns(make_df(spark, FILES_SCHEMA, rows), "path", "score")
    assert Counter(rows_of(find_secrets(docs, ACCEPT_ALL_MODEL), "doc_id")) == {
        (20,): 1,
        (23,): 5000,
        (None,): 3,
    }


def test_empty_tables(spark, findings):
    assert (
        rows_of(find_secrets(make_df(spark, FILES_SCHEMA, []), ACCEPT_ALL_MODEL)) == []
    )
    assert (
        rows_of(
            find_secrets(
                make_df(spark, FILES_SCHEMA, generate_files(3, 4)),
                train_secret_model(findings.limit(0)),
            )
        )
        == []
    )
