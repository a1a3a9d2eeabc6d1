"""Corpus self-join and near-duplicate removal based on the Jaccard similarity of word shingles.

Documents with identical shingle sets are grouped first, so exact duplicates add no comparisons. An LSH forest then
connects the distinct sets into candidate neighbourhoods, and exact similarities are computed within each. The texts
are scanned twice; the second pass shingles only the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.corpus import (
    DOC_KEY,
    MAX_LONG,
    join_texts,
    select_with_key,
    pack_rows,
)
from tallyhouse.llm.forest import LSHForest, candidate_links
from tallyhouse.llm.neighbourhoods import verify_links
from tallyhouse.llm.shingles import (
    NEAR_DUPLICATE_SIMILARITY,
    SHINGLE_WORDS,
    shingle_sets,
)
from tallyhouse.llm.workers import map_batches
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.session import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``shingle_words``-word shingle sets meet a similarity ``threshold``.

    There are no false positives, and recall is configured on ``forest``. ``block_shingles`` is the number of
    shingles on each side of a comparison; it limits memory use and does not change the result.
    """

    shingle_words: int = SHINGLE_WORDS
    threshold: float = NEAR_DUPLICATE_SIMILARITY
    forest: LSHForest = LSHForest()
    block_shingles: int = 2**19


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links``, the number of other rows linked to it.

    A cluster is a connected component of linked rows, and ``class_id`` is its smallest id. Texts are compared in full
    regardless of length, and a text shorter than a shingle forms a single shingle. Texts that are null or contain no
    words are never linked. The threshold is inclusive. Repeated rows count as duplicates of each other. Rows with a
    null id are included, and a cluster of only such rows has a null ``class_id``. Other columns are not read, and
    empty input yields empty output.
    """
    clusters_df = _cluster_documents(docs, config)
    return clusters_df.select(
        "doc_id", nullif("first.doc", lit(MAX_LONG)).alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` cluster, unchanged. Repeated rows are kept once."""
    duplicate_keys_df = (
        _cluster_documents(docs, config)
        .filter(struct(DOC_KEY) != col("first"))
        .select(DOC_KEY)
        .distinct()
    )
    return join_texts(
        deduplicate_by_key(pack_rows(docs), DOC_KEY),
        materialize(duplicate_keys_df, "duplicates"),
        "left_anti",
    ).select("row.*")


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``DOC_KEY``, ``first`` (the smallest key in its cluster) and ``n_links``."""
    signatures_df = materialize(_compute_signatures(docs, config), "signatures")
    digest_groups_df = (
        signatures_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min(struct(DOC_KEY)).alias("first"),
            count("*").alias("copies"),
            any_value("signature").alias("signature"),
        )
    )
    sets_df = materialize(
        digest_groups_df.withColumn("node", monotonically_increasing_id()), "sets"
    )

    neighbourhoods_df = _with_roots(
        connected_components(candidate_links(sets_df, config.forest, config.threshold))
    )
    candidates_df = sets_df.join(neighbourhoods_df, "node").selectExpr(
        "first.*", "node", "root AS hood", "copies"
    )
    shingles_df = materialize(
        _with_shingles(materialize(candidates_df, "candidates"), docs, config),
        "shingles",
    )
    links_df = materialize(
        verify_links(shingles_df, config.threshold, config.block_shingles), "links"
    )

    clusters_df = materialize(_resolve_clusters(sets_df, links_df), "classes")
    return lookup_join(
        signatures_df.drop("signature"),
        clusters_df,
        ["digest"],
        skewed_like=signatures_df,
    ).select(
        "doc_id",
        *DOC_KEY,
        coalesce("first", struct(DOC_KEY)).alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's MinHash ``signature`` and a 128-bit ``digest`` of its shingle set (null if empty)."""

    def hash_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        digests, signatures = [], []
        for chunk in ragged.text_chunk_slices(batch["text"]):
            hashes, offsets = shingle_sets(batch["text"][chunk], config.shingle_words)
            digests += [
                xxhash.xxh3_128_digest(doc_hashes) if len(doc_hashes) else None
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ]
            signatures.append(
                config.forest.signatures(hashes, offsets).cast(pa.binary())
            )
        output_batch = batch.drop_columns("text").append_column(
            "digest", pa.array(digests, pa.binary())
        )
        yield output_batch.append_column("signature", pa.concat_arrays(signatures))

    schema = (
        "doc bigint, version bigint, doc_id bigint, digest binary, signature binary"
    )
    return map_batches(
        select_with_key(docs, col("doc_id").cast("bigint"), "text"), hash_batch, schema
    )


def _with_shingles(
    candidates_df: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.text_chunk_slices(batch["text"]):
            hashes, offsets = shingle_sets(batch["text"][chunk], config.shingle_words)
            output_batch = (
                batch[chunk]
                .drop_columns("text")
                .append_column("size", pa.array(np.diff(offsets)))
            )
            yield output_batch.append_column(
                "shingles", ragged.to_lists(hashes.view(np.int64), offsets)
            )

    texts_df = deduplicate_by_key(
        prefilter_by_keys(select_with_key(docs, "text"), candidates_df, DOC_KEY),
        DOC_KEY,
    )
    texts_df = join_texts(texts_df, candidates_df, "inner").select(
        "hood", "node", "copies", "text"
    )
    schema = (
        "hood bigint, node bigint, copies bigint, size bigint, shingles array<bigint>"
    )
    return map_batches(texts_df, shingle_batch, schema)


def _resolve_clusters(sets_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Map each ``digest`` with links or duplicates to its cluster's smallest key (``first``) and its ``n_links``."""
    components_df = connected_components(links_df.select("node", "root"))
    link_counts_df = (
        links_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "node", "left")
    )
    linked_df = sets_df.join(link_counts_df, "node", "left").selectExpr(
        "digest",
        "first",
        "coalesce(root, node) AS root",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    linked_df = materialize(linked_df.filter("n_links > 0"), "linked")
    min_keys_df = linked_df.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(
        linked_df.drop("first"), min_keys_df, ["root"], skewed_like=linked_df
    ).drop("root")


def _with_roots(components_df: DataFrame) -> DataFrame:
    """Add a row mapping each component's root to itself."""
    return components_df.unionByName(
        components_df.selectExpr("root AS node", "root").distinct()
    )
