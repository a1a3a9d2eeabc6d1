"""Test language identification for held-out accuracy and parity with a reference naive Bayes implementation."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language import (
    CharNgrams,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    preserves_conflicting_columns,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows_of

LABELLED_SCHEMA = "text string, lang string"


def generate_labelled_texts(seed, num_texts, num_words):
    rng = Random(seed)
    return [
        (generate_text(rng, num_words, language), language)
        for language in rng.choices(list(SYLLABLES), k=num_texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*generate_labelled_texts(1, 90, 50), (None, "xx"), ("unlabelled", None)],
        )
    )


def test_classifies_held_out_three_word_texts(spark, model):
    predictions_df = identify_languages(
        make_df(spark, LABELLED_SCHEMA, generate_labelled_texts(2, 300, 3)), model
    )
    assert model.languages == ("de", "en", "ru")
    assert predictions_df.filter("lang = lang_pred").count() >= 297
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_probabilities_match_reference_naive_bayes(spark):
    training_rows = [("ab ab", "x"), ("Ab ab", "x"), ("bä b", "y")]
    ngram_config = CharNgrams(longest=2, bits=20)

    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return [*padded[1:], *zip(padded, padded[1:])]

    def joint_likelihood(text, language):
        class_samples = [sample for sample, label in training_rows if label == language]
        counts = Counter(
            ngram for sample in class_samples for ngram in extract_ngrams(sample)
        )
        return len(class_samples) * math.prod(
            (counts[ngram] + 0.5) / (counts.total() + 0.5 * 2**20)
            for ngram in extract_ngrams(text)
        )

    fitted_model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, training_rows), ngram_config, 0.5
    )
    texts = ["b", "AB", "ä q", "ba"]
    expected = [
        joint_likelihood(text, "x")
        / (joint_likelihood(text, "x") + joint_likelihood(text, "y"))
        for text in texts
    ]
    assert fitted_model.posteriors(pa.array(texts))[:, 0] == pytest.approx(
        expected, rel=1e-4
    )


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark, model):
    rng = Random(3)
    mostly_german = f"{generate_text(rng, 20_000)} {generate_text(rng, 80_000, 'de')}"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, mostly_german), (None, mostly_german)]
    result = collect_records(
        identify_languages(
            with_conflicting_columns(documents(spark, rows), "score", "lang_pred"),
            model,
        )
    )
    undetermined = [
        row["text"] for row in result if (row["lang_pred"], row["score"]) == ("und", 0)
    ]
    assert undetermined == [None, "", " ", "\n\n", "12 34 !?"]
    assert [row["lang_pred"] for row in result[-2:]] == ["de", "de"]
    assert all(
        0 <= row["score"] <= 1 for row in result
    ) and preserves_conflicting_columns(result)


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    training_rows = [("same", "zz"), ("same", "aa"), ("друг друг друг", "ru")]
    tied_model = train_language_model(make_df(spark, LABELLED_SCHEMA, training_rows))
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "same"), (2, "друг"), (3, None)]), "score"
    )
    assert rows_of(
        identify_languages(docs_df, tied_model),
        "doc_id",
        "lang_pred",
        F.round("score", 2),
    )[0] == (1, "aa", 0.5)
    assert (
        collect_records(filter_by_language_score(docs_df, tied_model))
        == collect_records(docs_df)[1:2]
    )


def test_handles_empty_input(spark, model):
    untrained_model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert rows_of(
        identify_languages(documents(spark, [(1, "text")]), untrained_model)
    ) == [(1, "text", "und", 0)]
    assert rows_of(identify_languages(documents(spark, []), model)) == []


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError):
        train_language_model(
            make_df(spark, LABELLED_SCHEMA, generate_labelled_texts(4, 20, 1)),
            CharNgrams(bits=25),
        )
