"""Unsupervised probabilistic record linkage for customer records.

Implements the model from Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each field of a pair is assigned
a comparison level with match weight log(m / u), where m and u are the probabilities of that level among matches and
non-matches. The u probabilities are estimated from random pairs, and the m probabilities by expectation
maximization (EM). Spark compares the pairs and counts the comparison patterns; fitting uses only those counts.

Exact email and phone matches get a term frequency adjustment, so placeholder values carry almost no weight.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    length,
    levenshtein,
    lit,
    log,
    lower,
    md5,
    negative,
    pmod,
    posexplode,
    regexp_replace,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.functions.text import extract_digits, is_not_blank, trim_to_null
from tallyhouse.functions.validators import PHONE_DIGITS
from tallyhouse.matching.identities import MAX_IDS_PER_CONTACT, normalize_email
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import hint_no_broadcast, lookup_join
from tallyhouse.operators.ranking import latest
from tallyhouse.operators.skew import HotKeys
from tallyhouse.session import materialize

logger = logging.getLogger(__name__)

CONTACT_FIELDS = ("email", "phone")
COMPARISON_FIELDS = ("name", "address", *CONTACT_FIELDS)
# Agreement levels for a field. A field missing from either record has a null level and does not affect the score.
COMPARISON_LEVELS = ("DIFFERENT", "RELATED", "CLOSE", "EQUAL")

# Each rule is (blocking key, fields the key forces to agree). All record pairs that share a key are scored. A name
# must be combined with another field, and so must a contact shared by more than ``MAX_IDS_PER_CONTACT`` ids.
BLOCKING_RULES = (
    (("rare_email",), ("email",)),
    (("rare_phone",), ("phone",)),
    (("email", "name"), ("email", "name")),
    (("phone", "name"), ("phone", "name")),
    (("name", "city"), ("name", "address")),
    (("name", "street"), ("name", "address")),
    (("street", "city"), ("address",)),
    (("postal_code", "first_word"), ("name", "address")),
    (("postal_code", "second_word"), ("name", "address")),
)
RANDOM_PAIR_RULE = -1
# Approximate records per window partition when sampling random pairs, and per salt bucket when self-joining a block.
RECORDS_PER_GROUP = 256

# Minimum match probabilities for the MATCH and REVIEW recommendations.
MATCH_THRESHOLD = 0.95
REVIEW_THRESHOLD = 0.2

# EM has converged when no pattern's match probability changes by more than this.
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100_000
_SMOOTHING = 0.5


@dataclass(frozen=True)
class MatchModel:
    """The prior log odds that a random pair matches, and the match weight for each field and comparison level.

    The weight of an exact contact match assumes that only the two ids in the pair share the contact.
    """

    prior: float
    weights: dict[str, list[float]]

    def log_odds(self) -> Column:
        """Return the log odds that a compared pair is a match."""
        field_weights = [
            coalesce(get(lit(weights), field), lit(0.0))
            for field, weights in self.weights.items()
        ]
        frequency_penalties = [
            when(
                col(contact) == COMPARISON_LEVELS.index("EQUAL"),
                log(col(f"{contact}_holders") - 1),
            ).otherwise(0.0)
            for contact in CONTACT_FIELDS
        ]
        return sum(field_weights, lit(self.prior)) - sum(frequency_penalties)


def score_customer_pairs(customers: DataFrame) -> DataFrame:
    """Fit a model on customers in the staging schema and score each candidate id pair from ``BLOCKING_RULES``.

    When more than ``MAX_IDS_PER_CONTACT`` ids have identical records, the minimum id represents the group. The
    other ids are paired only with that representative, whose scores against other records also apply to them.
    """
    records = materialize(normalize_records(customers), "customer-records")
    record_count = records.count()
    pairs = materialize(
        compare_pairs(
            union_by_name(
                [
                    generate_candidate_pairs(records),
                    generate_random_pairs(records, record_count),
                ]
            )
        ),
        "compared-pairs",
    )
    pattern_counts = (
        pairs.groupBy("rules", *COMPARISON_FIELDS)
        .agg(count("*").alias("pairs"))
        .collect()
    )
    model = fit(pattern_counts, record_count)

    pair_keys = ["system_a", "source_id_a", "system_b", "source_id_b"]
    candidates = pairs.filter(~array_contains("rules", RANDOM_PAIR_RULE)).withColumn(
        "log_odds", model.log_odds()
    )
    best_pairs = latest(
        candidates, pair_keys, ["log_odds", "name_a", "name_b", *COMPARISON_FIELDS]
    )
    probability = F.round(1 / (1 + exp(negative("log_odds"))), 6)
    recommendation = (
        when(probability >= MATCH_THRESHOLD, "MATCH")
        .when(probability >= REVIEW_THRESHOLD, "REVIEW")
        .otherwise("DISTINCT")
    )
    return best_pairs.select(
        *pair_keys,
        "name_a",
        "name_b",
        *(
            get(lit(list(COMPARISON_LEVELS)), field).alias(f"{field}_agreement")
            for field in COMPARISON_FIELDS
        ),
        probability.alias("match_probability"),
        recommendation.alias("recommendation"),
    )


def normalize_records(customers: DataFrame) -> DataFrame:
    """Normalize case and punctuation, drop blank ids, deduplicate, and add the number of ids sharing each contact."""

    def normalize_text(column: str) -> Column:
        return trim_to_null(regexp_replace(lower(column), r"[^\p{L}\p{N}]+", " "))

    phone_digits = extract_digits("phone")
    records = customers.filter(is_not_blank("source_id")).select(
        struct("source_system", "source_id").alias("id"),
        normalize_text("customer_name").alias("name"),
        normalize_text("address").alias("street"),
        normalize_text("city").alias("city"),
        normalize_text("zip_code").alias("postal_code"),
        normalize_email("email").alias("email"),
        when(
            length(phone_digits) >= PHONE_DIGITS, right(phone_digits, lit(PHONE_DIGITS))
        ).alias("phone"),
    )
    records_with_counts = records = materialize(records.distinct(), "distinct-records")
    hot_keys = HotKeys(records, *([contact] for contact in CONTACT_FIELDS))
    for contact in CONTACT_FIELDS:
        id_counts = records.groupBy(contact).agg(
            count_distinct("id").alias(f"{contact}_holders")
        )
        records_with_counts = lookup_join(
            records_with_counts, id_counts, [contact], skewed_like=hot_keys
        )
    return records_with_counts


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Pair records with different ids that share a blocking key; ``rules`` lists the rules each pair satisfies.

    Blocking runs on hashes, so full records are shuffled only when joined back to the pairs. Large blocks are
    salted to spread them across tasks.
    """
    name_tokens = split("name", " ")
    blocking_columns = {
        "first_word": get(name_tokens, 0),
        "second_word": get(name_tokens, 1),
        **{
            f"rare_{contact}": when(
                col(f"{contact}_holders") <= MAX_IDS_PER_CONTACT, col(contact)
            )
            for contact in CONTACT_FIELDS
        },
    }
    block_hashes = array(
        *(when(isnotnull(concat(*key)), xxhash64(*key)) for key, _ in BLOCKING_RULES)
    )
    content_hash = unhex(md5(to_json(struct(*records.columns[1:]))))
    keyed_records = records.withColumns(blocking_columns).select(
        struct(*records.columns).alias("record"),
        block_hashes.alias("blocks"),
        content_hash.alias("content"),
    )
    duplicate_groups = keyed_records.groupBy("content").agg(
        F.min("record").alias("first"), count("*").alias("ids")
    )
    duplicate_groups = materialize(
        duplicate_groups.filter(col("ids") > MAX_IDS_PER_CONTACT).drop("ids"),
        "record-pools",
    )
    keyed_records = lookup_join(
        keyed_records, duplicate_groups, ["content"], skewed_like=keyed_records
    )
    is_duplicate = expr("nvl(first < record, false)")
    applicable_rules = array_compact(
        transform("blocks", lambda block, rule: when(isnotnull(block), rule))
    )
    duplicate_pairs = (
        keyed_records.filter(is_duplicate)
        .select("first", "record", applicable_rules)
        .toDF("a", "b", "rules")
    )
    return duplicate_pairs.unionByName(
        _block_pairs(keyed_records.filter(~is_duplicate))
    )


def _block_pairs(keyed_records: DataFrame) -> DataFrame:
    keyed_records = keyed_records.withColumn("hash", xxhash64("content", "record.id"))
    members = keyed_records.select(
        "hash", posexplode("blocks").alias("rule", "block")
    ).filter(isnotnull("block"))
    block_sizes = members.groupBy("rule", "block").count().filter("count > 1")
    members = materialize(
        lookup_join(
            members, block_sizes, ["rule", "block"], "inner", skewed_like=members
        ),
        "block-members",
    )
    num_buckets = ceil(col("count") / RECORDS_PER_GROUP)
    salted = members.select(
        "rule",
        "block",
        pmod("hash", num_buckets).alias("group"),
        col("hash").alias("host"),
    )
    replicated = members.select(
        "rule",
        "block",
        explode(sequence(lit(0), num_buckets - 1)).alias("group"),
        "hash",
    )
    pairs = (
        replicated.join(hint_no_broadcast(salted), ["rule", "block", "group"])
        .filter("host < hash")
        .groupBy("host", "hash")
        .agg(sort_array(collect_set("rule")).alias("rules"))
    )
    records_by_hash = keyed_records.select("hash", "record")
    pairs = lookup_join(
        lookup_join(pairs, records_by_hash, ["hash"], "inner"),
        records_by_hash.toDF("host", "other"),
        ["host"],
        "inner",
    )
    ordered_pairs = pairs.selectExpr(
        "least(record, other) AS a", "greatest(record, other) AS b", "rules"
    )
    return ordered_pairs.filter("a.id <> b.id")


def generate_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Generate pseudo-random pairs by pairing each of the ``record_count`` records with its predecessor in hash order."""
    hashed_records = records.select(
        struct(*records.columns).alias("b"), xxhash64(*records.columns).alias("lot")
    )
    hash_window = Window.partitionBy(
        pmod("lot", lit(record_count // RECORDS_PER_GROUP + 1))
    ).orderBy("lot", "b")
    pairs = hashed_records.select(
        lag("b").over(hash_window).alias("a"),
        "b",
        lit([RANDOM_PAIR_RULE]).alias("rules"),
    )
    return pairs.filter("a.id <> b.id")


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair's ids and names, with each field's agreement as an index into ``COMPARISON_LEVELS``."""

    def is_equal(field: str) -> Column:
        return col(f"a.{field}") == col(f"b.{field}")

    def is_similar(field: str, max_edits: int) -> Column:
        return levenshtein(f"a.{field}", f"b.{field}", max_edits) >= 0

    def assign_level(
        comparison: Column, related: Column, close: Column, equal: Column
    ) -> Column:
        return (
            when(equal, 3)
            .when(close, 2)
            .when(related, 1)
            .when(isnotnull(comparison), 0)
        )

    shares_name_token = arrays_overlap(split("a.name", " "), split("b.name", " "))
    same_local_part = substring_index("a.email", "@", 1) == substring_index(
        "b.email", "@", 1
    )
    same_city_and_zip = is_equal("city") & is_equal("postal_code")
    # Street names repeat across cities, so also require a city or postal code match unless neither can be compared.
    compatible_locality = coalesce(
        greatest(is_equal("city"), is_equal("postal_code")), lit(True)
    )
    address_comparison = coalesce(
        is_equal("street"), is_equal("city"), is_equal("postal_code")
    )
    return pairs.select(
        *(col(f"{side}.id.source_system").alias(f"system_{side}") for side in "ab"),
        *(col(f"{side}.id.source_id").alias(f"source_id_{side}") for side in "ab"),
        *(col(f"{side}.name").alias(f"name_{side}") for side in "ab"),
        *(f"a.{contact}_holders" for contact in CONTACT_FIELDS),
        "rules",
        assign_level(
            is_equal("name"), shares_name_token, is_similar("name", 2), is_equal("name")
        ).alias("name"),
        assign_level(
            address_comparison,
            same_city_and_zip,
            is_similar("street", 2) & compatible_locality,
            is_equal("street") & compatible_locality,
        ).alias("address"),
        assign_level(
            is_equal("email"),
            same_local_part,
            is_similar("email", 1),
            is_equal("email"),
        ).alias("email"),
        assign_level(
            is_equal("phone"),
            is_similar("phone", 2),
            is_similar("phone", 1),
            is_equal("phone"),
        ).alias("phone"),
    )


def fit(pattern_counts: list[Row], record_count: int) -> MatchModel:
    """Fit the model by EM on pair counts per pattern of rules and levels. The number of patterns is bounded."""
    pattern_rows = sorted(
        (
            rule,
            *(-1 if row[field] is None else row[field] for field in COMPARISON_FIELDS),
            row.pairs,
            len(row.rules),
        )
        for row in pattern_counts
        for rule in row.rules
    )
    pattern_matrix = np.array(pattern_rows, dtype=np.int64).reshape(
        -1, len(COMPARISON_FIELDS) + 3
    )
    rule = pattern_matrix[:, 0]
    pair_counts = pattern_matrix[:, -2]
    rules_per_pair = pattern_matrix[:, -1]
    # One-hot encode the comparison levels, with shape (pattern rows, fields, levels).
    one_hot_levels = (
        pattern_matrix[:, 1:-2, None] == np.arange(len(COMPARISON_LEVELS))
    ).astype(float)
    is_candidate = rule != RANDOM_PAIR_RULE
    # Exclude a rule's blocking fields from training, since they agree whether or not the pair is a match.
    is_trainable = np.array(
        [
            [field not in blocking_fields for field in COMPARISON_FIELDS]
            for _, blocking_fields in BLOCKING_RULES
        ]
    )
    training_levels = one_hot_levels * is_trainable[rule][:, :, None]

    def estimate_level_probs(
        levels: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        counts = np.tensordot(sample_weights, levels, 1) + _SMOOTHING
        return counts / counts.sum(axis=1, keepdims=True)

    u_probs = estimate_level_probs(one_hot_levels, pair_counts * ~is_candidate)
    candidate_counts = pair_counts * is_candidate
    rule_index = np.maximum(rule, 0)
    posteriors = np.where(
        training_levels[:, :, COMPARISON_LEVELS.index("CLOSE") :].any(axis=(1, 2)),
        0.9,
        0.1,
    )
    for _ in range(_MAX_ITERATIONS):
        m_probs = estimate_level_probs(training_levels, candidate_counts * posteriors)
        weights = np.log(m_probs / u_probs)
        previous_posteriors = posteriors
        match_counts, non_match_counts = (
            np.bincount(rule_index, candidate_counts * probs) + _SMOOTHING
            for probs in (posteriors, 1 - posteriors)
        )
        posteriors = 1 / (
            1
            + np.exp(
                -np.log(match_counts / non_match_counts)[rule_index]
                - np.tensordot(training_levels, weights, 2)
            )
        )
        if np.abs(posteriors - previous_posteriors).max(initial=0) <= _TOLERANCE:
            break
    else:
        logger.warning(
            "the match model had not settled after %d steps", _MAX_ITERATIONS
        )

    # If only one other id shares a contact, the chance of a random exact match is u = 1 / (record_count - 1).
    exact_contact_index = [
        COMPARISON_FIELDS.index(contact) for contact in CONTACT_FIELDS
    ], COMPARISON_LEVELS.index("EQUAL")
    weights[exact_contact_index] = np.log(m_probs[exact_contact_index]) + math.log(
        max(record_count - 1, 1)
    )
    expected_matches = (
        candidate_counts * posteriors / rules_per_pair
    ).sum() + _SMOOTHING
    expected_non_matches = max(
        record_count * (record_count - 1) / 2 - expected_matches, 1.0
    )
    return MatchModel(
        float(np.log(expected_matches / expected_non_matches)),
        dict(zip(COMPARISON_FIELDS, weights.tolist())),
    )
