"""Detect and redact personal data (PII) using only DataFrame functions.

Strict formats find the definite matches. Looser patterns generate many more candidate spans, which may overlap:
phone numbers without a country code, obfuscated email addresses, identity numbers and dates. Gradient-boosted trees
score each candidate on its format and surrounding words. A per-kind threshold, calibrated on held-out labelled
documents, selects the candidates to redact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    desc,
    exists,
    floor,
    format_string,
    inline,
    isnull,
    lead,
    length,
    lit,
    nvl,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.corpus import DOC_KEY, bind, join_texts, select_with_key, pack_rows
from tallyhouse.llm.ensembles import (
    Ensemble,
    TrainingConfig,
    feature_array,
    fit_boosted_trees,
)
from tallyhouse.llm.lexical import (
    count_matched_chars,
    keyword_proximity,
    matched_char_ratio,
)
from tallyhouse.llm.spans import (
    ROW_KEY_COLUMNS,
    SpanGenerator,
    is_covered,
    add_span_offsets,
    generate_candidate_spans,
)
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.session import materialize

_DIGIT = "[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r" ?[\[(](?:at|AT)[\])] ?| (?:at|AT|@) "
_DOT = r" ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\."
# Number of score bins used for threshold calibration.
_SCORE_STEPS = 1000


def _passes_luhn(value: Column) -> Column:
    """Check whether a string has 13 to 19 digits and a valid Luhn checksum."""

    def validate_digits(digits: Column) -> Column:
        weighted = transform(
            split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
        )
        checksum = aggregate(
            weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
        )
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return bind(regexp_replace(value, "[^0-9]", ""), validate_digits)


# Strict formats, each mapped to a validator that matches must pass. Lookbehinds and possessive quantifiers do not
# change what matches; they keep the search linear and the stack depth constant on long runs.
FORMATS: dict[SpanGenerator, Callable[[Column], Column]] = {
    SpanGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ): lambda value: lit(True),
    SpanGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGIT): (
        lambda value: value.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")
    ),
    SpanGenerator("card", "[0-9](?:[ -]?[0-9])++", _DIGIT): _passes_luhn,
    SpanGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _DIGIT
    ): lambda value: count_matched_chars(value, _DIGIT).between(9, 15),
}
# Loose patterns whose candidate spans are scored by the model.
CANDIDATE_GENERATORS = (
    SpanGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++(?:{_AT})[\w-]++(?:(?:{_DOT})[\w-]++){{1,4}}",
        _AT,
    ),
    SpanGenerator(
        "ip",
        r"(?<![\w:])(?=:{0,2}\p{XDigit})(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        ":",
    ),
    SpanGenerator(
        "card",
        r"(?<![\w*])[0-9*Xx]{4}(?:[ ._/-]{0,3}[0-9*Xx]{4}){2}[ ._/-]{0,3}[0-9]{3,4}(?!\w)",
        _DIGIT,
    ),
    SpanGenerator(
        "phone", r"(?<![\w+.-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}+(?!\w)", _DIGIT
    ),
    SpanGenerator(
        "national_id",
        r"(?<![\w-])(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}[A-Z]?)\b",
        _DIGIT,
    ),
    SpanGenerator(
        "bank_account",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _DIGIT,
    ),
    SpanGenerator(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        _DIGIT,
    ),
)
GENERATORS = (*FORMATS, *CANDIDATE_GENERATORS)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Context keywords that precede each kind of personal data, and negative ones that precede other numbers and names.
CUES = {
    "email": ("email", "mail", "write", "contact", "reach", "send"),
    "ip": ("ip", "ipv6", "address", "host", "client", "from"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "telefon",
        "call",
        "mobile",
        "cell",
        "fax",
        "text",
        "whatsapp",
    ),
    "national_id": (
        "ssn",
        "social",
        "security",
        "passport",
        "license",
        "licence",
        "insurance",
        "taxpayer",
    ),
    "bank_account": (
        "iban",
        "account",
        "bank",
        "transfer",
        "konto",
        "compte",
        "cuenta",
    ),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}
NEGATIVE_CUES = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "part",
    "model",
    "version",
    "build",
    "tracking",
    "ticket",
    "item",
    "total",
    "price",
    "population",
    "published",
    "released",
    "updated",
    "ref",
    "code",
    "visit",
    "available",
    "time",
)


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble and per-kind score thresholds. Candidates of a kind with no threshold are never redacted."""

    trees: Ensemble
    thresholds: Mapping[str, float]


def train_span_model(
    labelled: DataFrame,
    min_precision: float = 0.98,
    training: TrainingConfig = TrainingConfig(),
) -> SpanModel:
    """Train on rows of ``text`` and ground-truth ``spans``, each with a ``kind``, a ``start`` and an ``end``.

    The trees are fitted on all candidates from two thirds of the texts. The thresholds maximize recall subject to
    ``min_precision`` on all candidates from the held-out third. Rows with a null in either column are dropped. A
    model trained without positive examples detects nothing beyond the strict formats.
    """
    candidates = add_span_offsets(
        generate_candidate_spans(
            labelled.dropna(subset=["text", "spans"]), GENERATORS, "spans"
        )
    )

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == col("kind"))
            & (span["start"] == col("start"))
            & (span["end"] == col("end"))
        )

    examples = candidates.filter(col("generator") >= len(FORMATS)).select(
        "text_hash",
        "start",
        "kind",
        _build_features().alias("features"),
        exists("spans", matches_candidate).alias("label"),
    )
    examples = materialize(examples, "proposals")
    is_held_out = pmod("text_hash", lit(3)) == 0
    trees = fit_boosted_trees(examples.filter(~is_held_out), training)
    scored = examples.filter(is_held_out).withColumn("score", trees.score("features"))
    return SpanModel(trees, calibrate(scored, min_precision))


def calibrate(scored: DataFrame, min_precision: float) -> dict[str, float]:
    """Return the ``score`` threshold per ``kind`` that maximizes recall on ``label`` subject to ``min_precision``.

    Each threshold is halfway between the lowest accepted positive and the next score down, for a margin on both sides.
    """
    bins = scored.groupBy("kind", floor(col("score") * _SCORE_STEPS).alias("step"))
    bins = bins.agg(count_if("label").alias("hits"), count("*").alias("rows"))
    score_window = Window.partitionBy("kind").orderBy(desc("step"))
    precision_curve = bins.withColumns(
        {
            "precision": F.sum("hits").over(score_window)
            / F.sum("rows").over(score_window),
            "threshold": (col("step") + lead("step", default=-1).over(score_window) + 1)
            / (2 * _SCORE_STEPS),
        }
    )
    valid_thresholds = precision_curve.filter(
        (col("hits") > 0) & (col("precision") >= min_precision)
    )
    return dict(valid_thresholds.groupBy("kind").min("threshold").collect())


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of personal data in its full ``text``, ordered by position.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``certain`` flag for strict-format
    matches, and a ``score``. Strict matches score 1 and are always returned. Other spans are returned if their score
    meets the threshold and no other returned span contains them. Among spans with the same offsets, the strict match
    or the higher score is kept.

    Null and empty texts have no spans. Every row gets a result, including duplicates and rows with a null id. Other
    columns are not read, and empty input gives empty output.
    """
    return _select_spans(docs, model, "doc_id")


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. All rows and all other columns are preserved.
    """
    detections = deduplicate_by_key(
        _select_spans(select_with_key(docs, "text"), model, *DOC_KEY).filter(
            size("spans") > 0
        ),
        DOC_KEY,
    )
    preceding = (
        Window.partitionBy(DOC_KEY)
        .orderBy("start", desc("end"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = detections.select(*DOC_KEY, inline("spans")).withColumn(
        "reached", nvl(F.max("end").over(preceding), lit(0))
    )
    redaction = struct("start", "reached", "end", "kind")
    redactions = spans.groupBy(DOC_KEY).agg(
        array_sort(collect_list(redaction)).alias("cuts")
    )
    rows = join_texts(pack_rows(docs), materialize(redactions, "cuts"), "left")
    text = when(isnull("cuts"), col("row.text")).otherwise(
        _redact_spans(col("row.text"), col("cuts"))
    )
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _select_spans(
    docs: DataFrame, model: SpanModel, *passthrough_cols: str
) -> DataFrame:
    generator = col("generator")
    score = col("score")
    is_strict = col("generator") < len(FORMATS)
    format_checks = [
        when(generator == i, validator(col("value")))
        for i, validator in enumerate(FORMATS.values())
    ]
    candidates = generate_candidate_spans(
        docs, GENERATORS, *passthrough_cols
    ).withColumn("features", when(~is_strict, _build_features()))
    score_expr = when(is_strict, coalesce(*format_checks).cast("double")).when(
        ~is_strict, model.trees.score("features")
    )
    scored = add_span_offsets(
        candidates.withColumn("score", score_expr).drop(
            "features", "value", "before", "after"
        )
    )

    thresholds = create_map(
        *(
            lit(item)
            for kind in KINDS
            for item in (kind, model.thresholds.get(kind, 2.0))
        )
    )
    meets_threshold = score >= when(is_strict, 1.0).otherwise(thresholds[col("kind")])
    is_selected = meets_threshold & (
        is_strict | ~is_covered(meets_threshold, score.desc())
    )
    span = when(
        is_selected, struct("start", "end", "kind", is_strict.alias("certain"), "score")
    )
    grouped = scored.withColumn("span", span).groupBy(
        *ROW_KEY_COLUMNS, *passthrough_cols
    )
    return grouped.agg(array_sort(collect_list("span")).alias("spans")).drop(
        *ROW_KEY_COLUMNS
    )


def _build_features() -> Column:
    value = col("value")
    before = col("before")
    after = col("after")
    kind = col("kind")
    return feature_array(
        [
            *(kind == name for name in KINDS),
            length(value),
            count_matched_chars(value, _DIGIT),
            matched_char_ratio(value, "[A-Za-z]"),
            *(
                count_matched_chars(value, separator)
                for separator in (" ", "-", r"\.", "/", ":", r"[(\[]", "[*Xx]")
            ),
            regexp_count(value, lit("[0-9]+")),
            length(regexp_extract(value, "[0-9]+", 0)),
            length(regexp_extract(reverse(value), "[0-9]+", 0)),
            value.rlike(r"\A\(?0"),
            _passes_luhn(value),
            coalesce(
                *(
                    when(kind == name, keyword_proximity(before, cues))
                    for name, cues in CUES.items()
                )
            ),
            keyword_proximity(
                before, {cue: None for cues in CUES.values() for cue in cues}
            ),
            keyword_proximity(before, NEGATIVE_CUES),
            before.rlike(r"[\p{Sc}#] ?\z"),
            before.rlike(r"[0-9][ ,.()/-]{0,2}\z"),
            after.rlike(r"\A[ ,.()/-]{0,2}[0-9]"),
            after.rlike(
                r"\A ?(?:[\p{Sc}%]|(?:USD|EUR|GBP|km|kg|ms|bytes|units|people)\b)"
            ),
        ]
    )


def _redact_spans(text: Column, redactions: Column) -> Column:
    """Replace each span with its placeholder. Slicing a character array keeps the runtime linear on long texts."""

    def apply_redactions(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start.cast("int") + 1, (end - start).cast("int")),
                "",
            )

        def render_segment(span: Column) -> Column:
            segment = concat(
                slice_text(span["reached"], span["start"]),
                format_string("[%S]", span["kind"]),
            )
            return when(span["reached"] <= span["start"], segment)

        suffix = slice_text(array_max(redactions["end"]), size(characters))
        return concat(array_join(transform(redactions, render_segment), ""), suffix)

    return bind(split(text, ""), apply_redactions)
