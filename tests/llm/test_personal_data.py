"""Test PII detection against reference regexes and on held-out sentences. All test data is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from tallyhouse.llm.ensembles import Ensemble, TrainingConfig
from tallyhouse.llm.personal_data import (
    KINDS,
    SpanModel,
    calibrate,
    find_personal_data,
    redact_personal_data,
    train_span_model,
)
from tallyhouse.sources.records import from_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

LABELLED_SCHEMA = "doc_id bigint, text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
FRAGMENTS = (
    *"..@@++  --()_a1905🙂\n\x01٣",
    *(
        "a@b.example",
        "10.0.0.1",
        "256",
        "0001",
        "4111 1111 1111 1111",
        "4222222222222",
        "+1 (202) 555-0143",
    ),
)
ACCEPT_ALL_MODEL = SpanModel(Ensemble("0.9D"), dict.fromkeys(KINDS, 0.5))


def strict_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (*match.span(), kind) for kind, match, is_valid in matches if is_valid(match[0])
    )


def generate_labelled_sentences(seed, num_sentences):
    """Yield labelled sentences in which the preceding words determine whether a number or date is PII."""
    rng = Random(seed)
    for doc_id in range(num_sentences):
        number = str(rng.randrange(10**9, 10**10))
        date = f"19{rng.randrange(10, 99)}-05-17"
        kind, context, value = rng.choice(
            [
                ("phone", "call", number),
                (None, "order", number),
                ("birth_date", "born on", date),
                (None, "published", date),
                ("email", "", f"{generate_text(rng, 1)} [at] example [dot] org"),
            ]
        )
        prefix = f"{generate_text(rng, rng.randrange(8))} {context} "
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        yield {
            "doc_id": doc_id,
            "text": f"{prefix}{value} {generate_text(rng, 3)}",
            "spans": spans,
        }


def spans_to_tuples(spans):
    return [(span["start"], span["end"], span["kind"]) for span in spans]


def test_certain_spans_match_reference_regexes_regardless_of_model_predictions(spark):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(2000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "+12345678 +123456789"]
    spans_df = find_personal_data(documents(spark, enumerate(texts)), ACCEPT_ALL_MODEL)
    certain_spans = {
        row["doc_id"]: spans_to_tuples(span for span in row["spans"] if span["certain"])
        for row in collect_records(spans_df)
    }
    assert certain_spans == dict(enumerate(map(strict_spans, texts)))


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        find_personal_data(documents(spark, [(1, "text")]), ACCEPT_ALL_MODEL)
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


def test_detects_pii_from_context_in_held_out_sentences(spark):
    training_rows = [
        *generate_labelled_sentences(2, 900),
        {"text": None, "spans": []},
        {"text": "call 2025550143", "spans": None},
    ]
    model = train_span_model(
        from_records(spark, LABELLED_SCHEMA, training_rows),
        training=TrainingConfig(trees=5),
    )
    held_out = list(generate_labelled_sentences(3, 300))
    predicted_spans = dict(
        find_personal_data(
            from_records(spark, LABELLED_SCHEMA, held_out), model
        ).collect()
    )
    assert (
        sum(
            spans_to_tuples(predicted_spans[row["doc_id"]])
            == spans_to_tuples(row["spans"])
            for row in held_out
        )
        >= 294
    )


def test_calibration_maximizes_recall_at_target_precision(spark):
    scored_rows = [("a", 0.9, True)] * 8 + [
        ("a", 0.7, False),
        ("a", 0.6, True),
        ("a", 0.4, False),
        ("a", 0.2, True),
    ]
    scored_rows += [("b", 0.9, False), ("b", 0.8, True), ("c", 0.6, True)]
    thresholds = calibrate(
        make_df(spark, "kind string, score double, label boolean", scored_rows), 0.9
    )
    assert thresholds == pytest.approx({"a": 0.5, "c": 0.3}, abs=0.001)


def test_handles_edge_cases_and_very_long_texts(spark):
    long_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 150_000,
        "é a@b.example " * 20_000,
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(long_texts, start=20),
        *[(None, "10.0.0.1")] * 3,
    ]
    result = collect_records(
        find_personal_data(
            with_conflicting_columns(documents(spark, rows), "spans"), ACCEPT_ALL_MODEL
        )
    )
    counts = Counter(
        (row["doc_id"], len(row["spans"])) for row in result if row["spans"]
    )
    assert len(result) == len(rows) and counts == {
        (21, 10_000): 1,
        (23, 1): 1,
        (24, 20_000): 1,
        (None, 1): 3,
    }


def test_redaction_inserts_kind_placeholders_and_merges_overlaps(spark):
    cases = {
        "🙂 a@b.example, 10.0.0.1": "🙂 [EMAIL], [IP]",
        "+4222222222222 paid": "[PHONE] paid",
        "4111 1111 1111 1111@b.example!": "[CARD]!",
        "nothing \x01 here": "nothing \x01 here",
        None: None,
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(1, text) for text in cases] * 2), "spans", "cuts"
    )
    result = collect_records(redact_personal_data(docs_df, ACCEPT_ALL_MODEL))
    assert Counter(row["text"] for row in result) == Counter(
        [*cases.values()] * 2
    ) and preserves_conflicting_columns(result)


def test_handles_empty_input(spark):
    untrained_model = train_span_model(from_records(spark, LABELLED_SCHEMA, []))
    (row,) = collect_records(
        find_personal_data(
            documents(spark, [(1, "call 2025550143 a@b.example")]), untrained_model
        )
    )
    assert spans_to_tuples(row["spans"]) == [(16, 27, "email")]
    assert (
        collect_records(find_personal_data(documents(spark, []), ACCEPT_ALL_MODEL))
        == []
    )
