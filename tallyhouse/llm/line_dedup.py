"""Line-level deduplication: remove blocks of lines that appear in an earlier document, using pairwise alignment.

Each document is represented by the hashes and lengths of its lines. Shared hashes pair each document with
earlier ones, a patience diff aligns each pair, and the common blocks are removed from the later text.

A hash pairs a document only with the earliest document containing it. A passage in a million documents thus yields
a million pairs rather than a quadratic number, so no cap on pairs is needed. The shorter document of each pair is
shuffled to the longer one, so a book that many pages quote is not replicated for each of them. The full texts are
shuffled at most once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.corpus import DOC_KEY, bind, join_texts, select_with_key, pack_rows
from tallyhouse.llm.outlines import HashedLines, find_repeated_lines
from tallyhouse.llm.shingles import mix64
from tallyhouse.llm.workers import map_batches
from tallyhouse.operators.joins import hint_no_broadcast, lookup_join
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.operators.skew import HotKeys
from tallyhouse.session import materialize

_KEY_SCHEMA = pa.schema(dict.fromkeys(DOC_KEY, pa.int64()))
# Key columns of the longer document in a pair (the "host"). The shorter document is the "guest".
_HOST_KEY = ["host_doc", "host_version"]
# Target number of guest lines per alignment group, raised to the host's line count if that is larger.
_LINES_PER_GROUP = 2**13


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting overlapping documents and removing duplicate blocks from the later one.

    Documents overlap if they share one or more consecutive lines totalling at least ``min_block_chars`` characters,
    regardless of document frequency. Shorter common blocks, such as a lone closing brace, are kept unless they make
    up the whole of both documents.
    """

    min_block_chars: int = 20


def dedup_lines(docs: DataFrame, config: OverlapConfig = OverlapConfig()) -> DataFrame:
    """Remove blocks shared with earlier documents from each ``text`` and report the line count in ``lines_removed``.

    Lines are compared after trimming spaces, tabs and carriage returns. Blank lines are ignored for matching and
    removed only inside a duplicate block. Duplicates within a single document are kept.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text. Duplicate rows count as
    one document: all are kept and get the same result. Null and empty texts are unchanged, an exact copy ends up with
    an empty text, long texts are never truncated, and empty input gives empty output. An existing ``lines_removed``
    column is overwritten; all other columns pass through.
    """
    hashed_lines = materialize(
        deduplicate_by_key(_hash_lines(docs), DOC_KEY), "outlines"
    )
    pairs = materialize(_overlapping_pairs(hashed_lines, config), "overlaps")
    duplicate_lines = materialize(_common_blocks(pairs, hashed_lines, config), "cuts")

    rows = join_texts(pack_rows(docs), duplicate_lines, "left")
    text = when(isnull("cut"), col("row.text")).otherwise(
        _remove_lines(col("row.text"), col("cut"))
    )
    row = (
        col("row")
        .withField("text", text)
        .withField("lines_removed", coalesce(array_size("cut"), lit(0)))
    )
    return rows.select(row.alias("row")).select("row.*")


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    return select_with_key(docs.filter(isnotnull("text")), lines.alias("lines")).select(
        *DOC_KEY,
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", lambda line: length(line)).alias("lengths"),
    )


def _overlapping_pairs(hashed_lines: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return overlapping pairs: the guest's ``DOC_KEY``, ``lines`` and ``is_later`` flag, plus ``_HOST_KEY``."""
    schema = "doc bigint, version bigint, lines bigint, anchor bigint"
    anchors = map_batches(
        hashed_lines, lambda batch: _anchors(batch, config.min_block_chars), schema
    )
    doc = struct(*DOC_KEY, "lines")
    anchor_stats = anchors.groupBy("anchor").agg(
        F.count("*").alias("holders"), F.min(doc).alias("source")
    )
    shared_anchors = anchor_stats.filter(col("holders") > 1).select("anchor", "source")
    return (
        lookup_join(
            anchors,
            materialize(shared_anchors, "anchors"),
            ["anchor"],
            "inner",
            skewed_like=anchors,
        )
        .filter(doc != col("source"))
        .select(doc.alias("later"), "source")
        .distinct()
        .withColumn("is_later", col("later.lines") <= col("source.lines"))
        .selectExpr(
            "is_later",
            "if(is_later, later, source) AS guest",
            "if(is_later, source, later) AS host",
        )
        .selectExpr(
            "guest.*",
            "is_later",
            *(f"host.{name} AS host_{name}" for name in (*DOC_KEY, "lines")),
        )
    )


def _anchors(batch: pa.RecordBatch, min_chars: int) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct anchors: hashes of the shortest line windows with ``min_chars`` characters.

    Windows extend forward and backward from each line, so they cover every block of at least that size. A shorter
    document forms a single window.
    """
    hashes, offsets = ragged.from_lists(batch["hashes"])
    lengths, _ = ragged.from_lists(batch["lengths"])
    non_blank = np.flatnonzero(lengths)
    hashes = hashes[non_blank].view(np.uint64)
    lengths = lengths[non_blank]
    doc_idx = ragged.parent_indices(offsets)[non_blank]

    char_offsets = ragged.sizes_to_offsets(lengths)
    line_idx = np.arange(len(doc_idx))
    window_chars = max(min_chars, 1)
    doc_start, doc_stop = (
        np.searchsorted(doc_idx, doc_idx, side=side) for side in ("left", "right")
    )
    forward_stop = np.searchsorted(char_offsets, char_offsets[:-1] + window_chars)
    backward_start = (
        np.searchsorted(char_offsets, char_offsets[1:] - window_chars, side="right") - 1
    )
    is_start = (forward_stop <= doc_stop) | (line_idx == doc_start)
    is_end = (doc_start <= backward_start) & (backward_start < line_idx)
    first = np.concatenate((line_idx[is_start], backward_start[is_end]))
    last = np.concatenate(
        (np.minimum(forward_stop, doc_stop)[is_start] - 1, line_idx[is_end])
    )
    # Prefix sums over hashes of adjacent line pairs give an order-sensitive window hash in two lookups.
    prefix_sums = np.cumsum(mix64(mix64(np.roll(hashes, 1)) + hashes))
    window_hashes = hashes[first] + prefix_sums[last] - prefix_sums[first]
    anchors = pa.table(
        {"owner": doc_idx[first], "anchor": window_hashes.view(np.int64)}
    )
    docs = batch.select(DOC_KEY).append_column("lines", pa.array(np.diff(offsets)))
    for distinct in (
        anchors.group_by(anchors.column_names, use_threads=False)
        .aggregate([])
        .to_batches()
    ):
        yield docs.take(distinct["owner"]).append_column("anchor", distinct["anchor"])


def _common_blocks(
    pairs: DataFrame, hashed_lines: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Collect into ``cut`` the line numbers of the blocks each document shares with its paired earlier documents."""
    schema = "doc bigint, version bigint, line int"
    lines = map_batches(
        _build_alignment_groups(pairs, hashed_lines),
        lambda batch: _align(batch, config.min_block_chars),
        schema,
    )
    return lines.groupBy(*DOC_KEY).agg(collect_set("line").alias("cut"))


def _build_alignment_groups(pairs: DataFrame, hashed_lines: DataFrame) -> DataFrame:
    """Join each host's hashed lines to those of its ``guests``, split into groups with a bounded line count.

    Group capacity is at least the host's line count, so its extra replicas shuffle no more data than its guests do.
    """
    capacity = greatest(F.max("host_lines"), lit(_LINES_PER_GROUP))
    group_counts = materialize(
        pairs.groupBy(_HOST_KEY).agg(ceil(F.sum("lines") / capacity).alias("parties")),
        "hosts",
    )
    hot_keys = HotKeys(pairs, _HOST_KEY, DOC_KEY)
    pairs_with_counts = lookup_join(
        pairs, group_counts, _HOST_KEY, "inner", skewed_like=hot_keys, is_large=True
    )
    guest_groups = (
        lookup_join(
            pairs_with_counts,
            hashed_lines,
            DOC_KEY,
            "inner",
            skewed_like=hot_keys,
            is_large=True,
        )
        .groupBy(*_HOST_KEY, pmod(xxhash64(*DOC_KEY), "parties").alias("party"))
        .agg(collect_list(struct(*hashed_lines.columns, "is_later")).alias("guests"))
    )
    hosts = lookup_join(
        group_counts,
        hashed_lines.withColumnsRenamed(dict(zip(DOC_KEY, _HOST_KEY))),
        _HOST_KEY,
        "inner",
        is_large=True,
    )
    replicas = hosts.selectExpr(
        *_HOST_KEY, "hashes", "lengths", "explode(sequence(0, parties - 1)) AS party"
    )
    return (
        hint_no_broadcast(replicas)
        .join(guest_groups, [*_HOST_KEY, "party"])
        .withColumnsRenamed(dict(zip(_HOST_KEY, DOC_KEY)))
    )


def _align(groups: pa.RecordBatch, min_block_chars: int) -> Iterator[pa.RecordBatch]:
    """Align each host-guest pair and yield ``DOC_KEY`` and ``line`` for every duplicate line in the later document."""
    guests = pa.RecordBatch.from_struct_array(groups["guests"].flatten())
    guest_iter = zip(
        count(len(groups)), _iter_hashed_lines(guests), guests["is_later"].to_pylist()
    )
    duplicate_lines: list[set[int]] = [set() for _ in range(len(groups) + len(guests))]
    for host_row, (host, num_guests) in enumerate(
        zip(_iter_hashed_lines(groups), groups["guests"].value_lengths().to_pylist())
    ):
        for guest_row, guest, is_later in islice(guest_iter, num_guests):
            if is_later:
                duplicate_lines[guest_row].update(
                    find_repeated_lines(host.excerpt(guest), guest, min_block_chars)
                )
            else:
                duplicate_lines[host_row].update(
                    find_repeated_lines(guest, host.excerpt(guest), min_block_chars)
                )
    keys = pa.concat_batches(
        [
            groups.select(DOC_KEY).cast(_KEY_SCHEMA),
            guests.select(DOC_KEY).cast(_KEY_SCHEMA),
        ]
    )
    keys = keys.take(
        np.repeat(
            np.arange(len(duplicate_lines)), [len(lines) for lines in duplicate_lines]
        )
    )
    yield keys.append_column(
        "line",
        pa.array([line for lines in duplicate_lines for line in lines], pa.int32()),
    )


def _iter_hashed_lines(batch: pa.RecordBatch) -> Iterator[HashedLines]:
    (hashes, offsets), (lengths, _) = ragged.from_lists(
        batch["hashes"]
    ), ragged.from_lists(batch["lengths"])
    return (
        HashedLines.of(hashes[start:end], lengths[start:end])
        for start, end in pairwise(offsets.tolist())
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda i: lines[i]), "\n")

    return bind(split(text, "\n"), join_remaining_lines)
