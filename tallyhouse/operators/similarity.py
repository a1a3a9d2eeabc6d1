"""An exact edit-distance join that avoids all-pairs comparison within large blocks."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate, combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    length,
    levenshtein,
    lit,
    pmod,
    substr,
    xxhash64,
)

from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.joins import hint_no_broadcast, lookup_join
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.session import materialize

# For blocks of up to this many strings, pairwise comparison is cheaper than generating signatures.
SMALL_BLOCK_SIZE = 32
# Number of segments per signature. Higher values produce fewer false positives but more signatures.
KEPT_SEGMENTS = 3

_SEGMENT_RANGE_SCHEMA = "struct<first:int, last:int, shift:int>"


def edit_distance_join(
    probes: DataFrame,
    entries: DataFrame,
    blocking_keys: Sequence[str],
    *,
    probe_text: str,
    entry_text: str,
    max_edits: int,
    small_block: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return all distinct pairs of probe and entry strings in the same block that are at most ``max_edits`` apart.

    The result contains the blocking keys, both strings and their ``edit_distance``. There are no false negatives.
    """
    candidates = generate_candidate_pairs(
        probes.select(*blocking_keys, probe_text),
        entries.select(*blocking_keys, entry_text),
        max_edits,
        small_block,
    )
    distance = levenshtein(probe_text, entry_text, max_edits).alias("edit_distance")
    return (
        candidates.select(*blocking_keys, probe_text, entry_text, distance)
        .filter("edit_distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(
    probes: DataFrame,
    entries: DataFrame,
    max_edits: int,
    small_block: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Generate candidate pairs from DataFrames that contain the blocking keys followed by one text column.

    Each entry in a large group is split into even segments. Edits can affect at most ``max_edits`` segments, so the
    others must appear unchanged, possibly shifted, in any matching probe. Each such signature defines a smaller
    group. If a group is still large, e.g. when names share a long prefix, the excluded segments must also match and
    are split in the same way. Splitting stops once the remaining text is no longer than ``max_edits``.
    """
    blocking_keys = probes.columns[:-1]

    def init_groups(df: DataFrame) -> DataFrame:
        return df.distinct().withColumns(
            {"_group": xxhash64(*blocking_keys), "_rest": col(df.columns[-1])}
        )

    probes = init_groups(probes)
    entries = init_groups(entries)
    candidates = []
    while True:
        group_stats = entries.groupBy("_group").agg(
            count("*").alias("size"), F.max(length("_rest")).alias("longest")
        )
        large_groups = materialize(
            group_stats.filter(col("size") > small_block), "crowded-groups"
        )
        splittable = large_groups.filter(col("longest") > max_edits).select("_group")
        candidates.append(
            _join_within_groups(
                probes,
                lookup_join(entries, splittable, ["_group"], "left_anti"),
                large_groups,
                blocking_keys,
                small_block,
            )
        )
        if splittable.isEmpty():
            return union_by_name(candidates)
        probes = _split_by_signature(probes, splittable, max_edits, max_edits)
        entries = _split_by_signature(entries, splittable, max_edits, 0)


def _join_within_groups(
    probes: DataFrame,
    entries: DataFrame,
    large_groups: DataFrame,
    blocking_keys: Sequence[str],
    bucket_size: int,
) -> DataFrame:
    """Join probes to entries by group, salting remaining large groups into buckets of about ``bucket_size`` entries.

    Neither side is broadcast: Spark's size estimate ignores that each string explodes into many signatures.
    """
    salt_counts = large_groups.select(
        "_group", ceil(col("size") / bucket_size).alias("_shares")
    )
    salt = pmod(xxhash64(*entries.columns), coalesce("_shares", lit(1)))
    entries = (
        lookup_join(entries, salt_counts, ["_group"])
        .withColumn("_share", salt)
        .drop("_shares", "_rest")
    )
    nonempty_buckets = entries.select("_group", "_share").distinct()
    salted_probes = lookup_join(
        probes.drop("_rest"), nonempty_buckets, ["_group"], "inner", is_large=True
    )
    return salted_probes.join(
        hint_no_broadcast(entries), ["_group", "_share", *blocking_keys]
    ).drop("_group", "_share")


def _split_by_signature(
    df: DataFrame, groups: DataFrame, max_edits: int, max_shift: int
) -> DataFrame:
    """Explode the strings in ``groups`` to one row per signature (``_group``), with the excluded text as ``_rest``."""
    filtered = materialize(
        lookup_join(df, groups, ["_group"], "left_semi").distinct(), "crowded-texts"
    )
    # Each string explodes into many signatures, so repartition across all tasks even if the input is small.
    repartitioned = filtered.repartition(get_shuffle_partitions(df), *filtered.columns)
    layouts = from_json(
        lit(json.dumps(_signature_layouts(max_edits, max_shift))),
        f"array<array<{_SEGMENT_RANGE_SCHEMA}>>",
    )
    exploded = repartitioned.withColumn("_layout", explode(layouts))
    return exploded.withColumns(
        _signature_columns(col("_rest"), col("_layout"), max_edits)
    ).drop("_layout")


def _signature_layouts(max_edits: int, max_shift: int) -> list[list[dict[str, int]]]:
    """List every way to exclude ``max_edits`` segments and change their lengths by at most ``max_shift`` in total.

    Each layout lists the retained segment ranges with their start boundary, end boundary and shift.
    """
    num_segments = max_edits + KEPT_SEGMENTS
    length_deltas = [
        deltas
        for deltas in product(range(-max_shift, max_shift + 1), repeat=max_edits)
        if sum(map(abs, deltas)) <= max_shift
    ]
    return [
        [
            {"first": prev_edit + 1, "last": next_edit, "shift": shift}
            for prev_edit, next_edit, shift in zip(
                (-1, *edited), (*edited, num_segments), accumulate(deltas, initial=0)
            )
        ]
        for edited in combinations(range(num_segments), max_edits)
        for deltas in length_deltas
    ]


def _signature_columns(
    text: Column, layout: Column, max_edits: int
) -> dict[str, Column]:
    """Build ``_group`` (a hash of retained substrings, positions and entry length) and ``_rest`` (excluded text)."""
    num_segments = max_edits + KEPT_SEGMENTS
    segment_ranges = [layout[index] for index in range(max_edits + 1)]
    entry_length = length(text) - segment_ranges[-1]["shift"]
    offsets = [
        (entry_length * segment_range[bound] / num_segments).cast("int")
        + segment_range["shift"]
        for segment_range in segment_ranges
        for bound in ("first", "last")
    ]
    substrings = [
        substr(text, start + 1, end - start) for start, end in pairwise(offsets)
    ]
    return {
        "_group": xxhash64("_group", entry_length, layout["last"], *substrings[::2]),
        "_rest": concat(lit(""), *substrings[1::2]),
    }
