"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.forest import LSHForest, candidate_links
from tallyhouse.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, rows_of, settings


def cluster_by_brute_force(texts):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    link_counts, cluster_ids = Counter(), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            link_counts.update((a, b))
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = (
                cluster_ids
                if low == high
                else [
                    low if cluster_id == high else cluster_id
                    for cluster_id in cluster_ids
                ]
            )
    return [
        (doc_id, cluster_ids[doc_id], link_counts[doc_id])
        for doc_id in range(len(texts))
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    rng, texts = Random(1), []
    for _ in range(60):
        texts.append(generate_text(rng, rng.randint(40, 200)))
        # Derive each version from the previous one so clusters form chains and many pairs are near the threshold.
        texts += [
            replace_random_words(rng, texts[-1], rng.randint(0, 3)) for _ in range(2)
        ]
        for _ in range(rng.randrange(4)):
            texts.append(
                replace_random_words(rng, texts[-1], rng.randint(0, 3)).upper()
            )
    rng.shuffle(texts)
    assert rows_of(
        jaccard_join(documents(spark, enumerate(texts)))
    ) == cluster_by_brute_force(texts)


def test_large_clusters_of_exact_and_near_duplicates_keep_all_links(spark):
    rng = Random(2)
    loose_cluster_base = generate_text(rng, 150)
    tight_cluster_base = generate_text(rng, 400)
    passage = generate_text(rng, 60)
    texts = [
        *(
            replace_random_words(rng, loose_cluster_base, rng.randint(0, 4))
            for _ in range(200)
        ),
        *(replace_random_words(rng, tight_cluster_base, 1) for _ in range(40)),
        *(f"{passage} {generate_text(rng, rng.randint(3, 30))}" for _ in range(100)),
        *[generate_text(rng, 30)] * 150,
    ]
    with settings(spark, LARGE_DATA_CONF):
        joined_df = jaccard_join(
            documents(spark, enumerate(texts)), SimilarityConfig(block_shingles=5000)
        )
        assert rows_of(joined_df) == cluster_by_brute_force(texts)


def test_oversized_leaf_yields_about_one_link_per_member(spark):
    signatures_df = spark.range(2000).select(
        col("id").alias("node"), lit(bytes(24 * 8 * 2)).alias("signature")
    )
    with settings(spark, LARGE_DATA_CONF):
        links = set(rows_of(candidate_links(signatures_df, LSHForest(), 0.8)))
    assert links >= {(node + 1, node) for node in range(1999)} and len(links) < 2100


def test_oversized_leaf_does_not_drop_links_of_other_rows(spark):
    rng = np.random.default_rng(5)
    hot_signature, rare_signature = rng.integers(
        2**16, size=(2, 24, 8), dtype=np.uint16
    )
    # The mask changes a fifth of the signature values and limits the common prefix to five values in every tree.
    flip_mask = np.zeros((24, 8), np.uint16)
    flip_mask[:, 5], flip_mask[:14, 6] = 1, 1
    rows = [
        (-1, rare_signature),
        (-2, rare_signature ^ flip_mask),
        (-3, hot_signature ^ flip_mask),
    ]
    others_df = spark.createDataFrame(
        [(node, signature.tobytes()) for node, signature in rows],
        "node bigint, signature binary",
    )
    signatures_df = others_df.union(
        spark.range(2000).select("id", lit(hot_signature.tobytes()))
    )
    links = rows_of(candidate_links(signatures_df, LSHForest(), 0.8))
    assert (-1, -2) in links and any(neighbor == -3 for _, neighbor in links)


def test_safe_depth_is_longest_prefix_meeting_recall_target():
    forest = LSHForest()
    assert [forest.safe_depth(threshold) for threshold in (0.97, 0.86, 0.83, 0.8)] == [
        8,
        7,
        6,
        5,
    ]
    assert forest.chance(0.8, 5) >= forest.recall > forest.chance(0.8, 6)
    with pytest.raises(ValueError):
        LSHForest(trees=2).safe_depth(0.8)


def test_handles_edge_cases_and_similarity_exactly_at_threshold(spark):
    rng = Random(3)
    words = generate_text(rng, 15).split()
    long_text = generate_text(rng, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, None), (21, ""), (22, " X ")],
        *[(30, " ".join(words[:12])), (31, " ".join(words[:14]))],
        *[
            (40, long_text),
            (40, long_text),
            (None, replace_random_words(rng, long_text, 500)),
            (None, "only without an id"),
        ],
    ]
    expected = [
        *(
            (doc_id, doc_id, int(text == "x"))
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[
            (20, 20, 0),
            (21, 21, 0),
            (22, EDGE_CASE_TEXTS.index("x"), 1),
            (30, 30, 1),
            (31, 30, 1),
        ],
        *[(40, 40, 2), (40, 40, 2), (None, 40, 2), (None, None, 0)],
    ]
    assert Counter(
        rows_of(jaccard_join(with_conflicting_columns(documents(spark, rows))))
    ) == Counter(expected)


def test_keeps_one_row_per_cluster(spark):
    rng = Random(4)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (3, text),
        (3, text),
        (3, other_text),
        (5, replace_random_words(rng, text, 1)),
        (None, text),
        (7, None),
        (8, None),
    ]
    deduplicated = collect_records(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        [(3, text), (3, other_text), *rows[-2:]]
    )
    assert preserves_conflicting_columns(deduplicated)


def test_handles_empty_input(spark):
    assert rows_of(jaccard_join(documents(spark, []))) == []
