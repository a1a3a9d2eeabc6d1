"""Detect leaked credentials using only built-in DataFrame functions.

Regular expressions generate candidates: well-known credential formats, values in assignments or URLs, and long
random-looking tokens. Most candidates are checksums, identifiers or placeholders. A random forest trained on
manually labelled findings filters out these false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    isnotnull,
    least,
    left,
    length,
    lit,
)

from tallyhouse.llm.ensembles import (
    Ensemble,
    TrainingConfig,
    feature_array,
    fit_random_forest,
)
from tallyhouse.llm.lexical import any_of, keyword_proximity, matched_char_ratio
from tallyhouse.llm.spans import (
    SpanGenerator,
    is_covered,
    add_span_offsets,
    generate_candidate_spans,
)

_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]{0,32}-----)?"
)
# An equals sign or colon (except the colon after a URL's username), followed by an optional opening quote.
_ASSIGNMENT = r"""[=:](?<!://[^\s/:@]{0,64}:)[ \t]{0,4}["']?"""
# Published credential formats come first, followed by the generic patterns.
GENERATORS = (
    SpanGenerator("private_key", _KEY_BLOCK, "-----BEGIN"),
    SpanGenerator("cloud_key", r"A(?:[KS]IA[A-Z0-9]{16}|Iza[\w-]{35})(?![\w-])"),
    SpanGenerator(
        "service_token",
        r"\b(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-)[\w-]{16,}+",
        "[_-]",
    ),
    SpanGenerator(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", "eyJ"
    ),
    SpanGenerator("url_password", r"[^\s/@]++(?=@)", "://", lead=r"://[^\s/:@]*+:"),
    SpanGenerator(
        "assigned_value", r"""(?!//)[^\s"',;]{6,}+""", "[=:]", lead=_ASSIGNMENT
    ),
    SpanGenerator(
        "random_token",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        "[0-9]",
    ),
)
FINDING_COLUMNS = ("doc_id", "path", "kind", "start", "end", "value", "before", "after")

# Words that are common in placeholders, identifiers and settings, but rare in randomly generated secrets.
DICTIONARY = (
    "access",
    "account",
    "admin",
    "api",
    "application",
    "auth",
    "bar",
    "base",
    "cache",
    "change",
    "class",
    "client",
    "config",
    "content",
    "data",
    "default",
    "demo",
    "development",
    "disabled",
    "dummy",
    "enabled",
    "env",
    "error",
    "example",
    "fake",
    "false",
    "field",
    "file",
    "foo",
    "get",
    "handler",
    "here",
    "hidden",
    "host",
    "index",
    "info",
    "input",
    "insert",
    "json",
    "key",
    "local",
    "main",
    "manager",
    "name",
    "none",
    "null",
    "optional",
    "pass",
    "password",
    "path",
    "placeholder",
    "private",
    "production",
    "public",
    "read",
    "redacted",
    "replace",
    "request",
    "required",
    "response",
    "sample",
    "secret",
    "self",
    "server",
    "service",
    "session",
    "settings",
    "string",
    "test",
    "text",
    "the",
    "this",
    "todo",
    "token",
    "true",
    "type",
    "undefined",
    "user",
    "value",
    "with",
    "xxx",
    "your",
)
# Context keywords that suggest a secret, and those that suggest a harmless random-looking value.
SECRET_CUES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "token",
    "key",
    "apikey",
    "credential",
    "credentials",
    "auth",
    "authorization",
    "bearer",
)
NEGATIVE_CUES = (
    "sha",
    "md",
    "hash",
    "checksum",
    "digest",
    "commit",
    "revision",
    "integrity",
    "etag",
    "fingerprint",
    "uuid",
    "id",
    "example",
    "sample",
    "dummy",
    "fake",
    "public",
)
# Path substrings that suggest production config, and those that suggest samples or generated files.
PRODUCTION_PATHS = ("env", "conf", "settings", "secret", "credential", "deploy", "prod")
SAMPLE_PATHS = (
    "test",
    "spec",
    "fixture",
    "mock",
    "example",
    "sample",
    "docs",
    "readme",
    "lock",
    "vendor",
)

# Matches a transition between character classes (lowercase, uppercase, digit, other).
_CLASS_CHANGE = (
    "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Ensemble
    dictionary: Sequence[str]


def candidate_secrets(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return all candidates with ``FINDING_COLUMNS`` for manual labelling. ``path`` names the file path column."""
    return add_span_offsets(_generate_candidates(docs, path)).select(*FINDING_COLUMNS)


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    training: TrainingConfig = TrainingConfig(trees=25, depth=9),
) -> SecretModel:
    """Train a classifier on ``candidate_secrets`` rows labelled with a boolean ``is_secret`` column.

    Rows with a null label are ignored. A model trained without positive examples reports no secrets.
    """
    examples = findings.select(
        "value",
        _build_features(dictionary).alias("features"),
        col("is_secret").alias("label"),
    )
    return SecretModel(fit_random_forest(examples, training), dictionary)


def find_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Return a row per secret in each full ``text``: ``doc_id``, ``kind``, ``start``, ``end``, ``score``, ``masked``.

    Offsets are in code points and ``end`` is exclusive. The score is the fraction of trees that classify the candidate
    as a secret, and must be at least ``threshold``. Secrets nested in another are dropped, and if several patterns
    match the same span, the first sets its kind. ``masked`` reveals at most a quarter of the value, up to four
    characters.

    Null and empty texts yield no findings, and a null path carries no signal. Duplicate rows and rows with a null id
    are reported like any other. Other columns are not read, and empty input gives empty output.
    """
    visible_prefix = left(
        col("value"), least(lit(4), floor(col("length") / 4).cast("int"))
    )
    scored = (
        _generate_candidates(docs, path)
        .withColumn("features", _build_features(model.dictionary))
        .withColumns(
            {
                "score": model.forest.score("features"),
                "masked": concat(visible_prefix, lit("****")),
            }
        )
    )
    is_secret = col("score") >= threshold
    with_offsets = add_span_offsets(
        scored.drop("features", "value", "before", "after", "path")
    )
    findings = with_offsets.withColumn(
        "is_listed", is_secret & ~is_covered(is_secret)
    ).filter("is_listed")
    return findings.select("doc_id", "kind", "start", "end", "score", "masked")


def _generate_candidates(docs: DataFrame, path: str) -> DataFrame:
    return generate_candidate_spans(
        docs, GENERATORS, "doc_id", col(path).cast("string").alias("path")
    ).filter(isnotnull("value"))


def _build_features(dictionary: Sequence[str]) -> Column:
    value = col("value")
    before = col("before")
    after = col("after")
    path = col("path")
    return feature_array(
        [
            *(col("kind") == generator.kind for generator in GENERATORS),
            length(value),
            *(
                matched_char_ratio(value, char_class)
                for char_class in (
                    "[a-z]",
                    "[A-Z]",
                    "[0-9]",
                    r"\p{XDigit}",
                    "[^A-Za-z0-9]",
                )
            ),
            matched_char_ratio(value, _CLASS_CHANGE),
            matched_char_ratio(value, "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
            matched_char_ratio(value, r"(.)(?=\1)"),
            matched_char_ratio(value, any_of(dictionary)),
            value.rlike(r"\A[$<{%\[]|[(\[]"),
            path.rlike(any_of(PRODUCTION_PATHS)),
            path.rlike(any_of(SAMPLE_PATHS)),
            keyword_proximity(before, SECRET_CUES),
            keyword_proximity(before, NEGATIVE_CUES),
            after.rlike(rf"\A\W*{any_of(NEGATIVE_CUES)}\b"),
            before.rlike(r"""["']\z"""),
        ]
    )
