"""URL classification using explicit rules, with a fallback to gradient-boosted trees on lexical features.

Rules and trees are column expressions, so classification reads only the URL. No shuffle is needed unless the model's
suffix tables are too large to broadcast.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    struct,
    translate,
    when,
)

from tallyhouse.llm.ensembles import (
    Ensemble,
    TrainingConfig,
    feature_array,
    fit_boosted_trees,
)
from tallyhouse.llm.lexical import count_matched_chars, entropy, matched_char_ratio
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import HotKeys
from tallyhouse.session import materialize

ALLOW, BLOCK = "allow", "block"
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "score")

# Pseudo-count of URLs used to smooth each suffix's block rate towards the global average.
_SUFFIX_SMOOTHING = 20
# Source column and regex for each suffix type: the host's top-level domain and the path's file extension.
_SUFFIX_PATTERNS = {
    "domain": ("host", r"\.([^.:]{1,63})(?::[0-9]*)?\z"),
    "extension": ("path", r"\.(\w{1,8})\z"),
}


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble and one statistics table per suffix type, computed over all labelled URLs."""

    trees: Ensemble
    suffixes: dict[str, DataFrame]


def train_url_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> UrlModel:
    """Train a model on all distinct (``url``, ``blocked``) pairs.

    Rows with a null in either column are dropped. A model trained without any blocked URLs allows every URL.
    """
    pairs = labelled.select("url", col("blocked").alias("label")).dropna().distinct()
    urls = materialize(_parse_urls(pairs), "urls")
    base_rate = urls.agg(avg(col("label").cast("int"))).first()[0] or 0.0

    def compute_suffix_stats(kind: str) -> DataFrame:
        excess = (count_if("label") - base_rate * count("*")) / (
            count("*") + _SUFFIX_SMOOTHING
        )
        return materialize(
            urls.groupBy(kind)
            .agg(excess, count("*"))
            .toDF(kind, *_suffix_stat_columns(kind)),
            kind,
        )

    suffix_stats = {kind: compute_suffix_stats(kind) for kind in _SUFFIX_PATTERNS}
    examples = _with_features(urls, suffix_stats).select("url", "features", "label")
    return UrlModel(fit_boosted_trees(examples, config), suffix_stats)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule``, ``verdict`` and model ``score`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues up to ``?`` or ``#``. The longest matching rule takes precedence, with ties going to the first. If no rule
    matches, a URL is blocked when its score is at least ``threshold``. Rules are evaluated sequentially, so this is
    intended for up to a few hundred of them.

    A URL that is null, empty or missing ``://`` gets an empty host and path and is scored normally. There is no limit
    on URL length. All rows are kept, including duplicates, and empty input produces empty output. Existing columns
    with the same names as the result columns are overwritten; all others pass through.
    """
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(str(rule)), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    if rule_matches:
        best_match = coalesce(*rule_matches).cast(
            "struct<rule: string, verdict: string>"
        )
    scored = _with_features(
        _parse_urls(pages.select("url", struct("*").alias("row"))), model.suffixes
    )
    scored = scored.withColumns(
        {"score": model.trees.score("features"), "ruling": best_match}
    )
    predicted = when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {"rule": col("ruling.rule"), "verdict": coalesce("ruling.verdict", predicted)}
    )
    row = col("row")
    for name in RESULT_COLUMNS:
        row = row.withField(name, col(name))
    return classified.select(row.alias("row")).select("row.*")


def _parse_urls(df: DataFrame) -> DataFrame:
    """Add the host, path and suffix columns parsed from ``url``, replacing null URLs with empty strings."""
    url, url_regex = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, url_regex, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    suffixes = {
        kind: lower(regexp_extract(part, pattern, 1))
        for kind, (part, pattern) in _SUFFIX_PATTERNS.items()
    }
    return df.withColumns(
        {"url": url, "host": host, "path": regexp_extract(url, url_regex, 2)}
    ).withColumns(suffixes)


def _suffix_stat_columns(kind: str) -> tuple[str, str]:
    """Return the column names for a suffix's block rate in excess of the average and for its URL count."""
    return f"{kind}_excess", f"{kind}_urls"


def _with_features(parsed: DataFrame, suffix_stats: dict[str, DataFrame]) -> DataFrame:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    features = [
        *(length(part) for part in (url, host, path, query)),
        count_matched_chars(host, r"\."),
        count_matched_chars(host, "-"),
        regexp_count(path, lit("[^/]+")),
        *(matched_char_ratio(part, "[0-9]") for part in (url, host, path)),
        entropy(url),
        entropy(host),
        regexp_count(query, lit("[^&;]+")),
        regexp_count(query, lit("=[^&;]{16}")),
        regexp_count(url, lit(r"%\p{XDigit}{2}")),
        *(col(name) for kind in suffix_stats for name in _suffix_stat_columns(kind)),
    ]
    hot_keys = HotKeys(parsed, *([kind] for kind in suffix_stats))
    for kind, stats in suffix_stats.items():
        parsed = lookup_join(parsed, stats, [kind], skewed_like=hot_keys)
    return parsed.withColumn("features", feature_array(features))
