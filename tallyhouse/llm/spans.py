"""Extract candidate spans by regex, with their context and offsets, using only built-in SQL functions.

Spark has no function that returns the offsets of all matches. Instead, each match is wrapped in a delimiter and the
text is split into alternating gaps and matches; a running sum of their lengths gives the offsets. Run time is linear
in the text length, and only the candidates are shuffled, never the full texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    desc,
    inline_outer,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

# Columns that uniquely identify an input row. The first two form the partition key and are stable across task retries.
ROW_KEY_COLUMNS = ["text_hash", "origin", "row"]
# Number of context characters kept on each side of a span.
CONTEXT_LENGTH = 48

# Control characters: the span delimiter, and its replacement where it already occurs in the input.
_MARKER, _STAND_IN = "\x01", "\x02"


@dataclass(frozen=True)
class SpanGenerator:
    """Generates candidate spans of a given ``kind`` from the leftmost non-overlapping matches of ``pattern``.

    ``lead`` must match immediately before a span and must not contain capturing groups. ``clue`` is a cheaper
    prefilter regex that must match every text containing a span.
    """

    kind: str
    pattern: str
    clue: str = ""
    lead: str = ""

    def fenced(self, text: Column) -> Column:
        """Insert a delimiter before and after each span in ``text``."""
        if self.lead:
            return regexp_replace(
                text, f"({self.lead})({self.pattern})", f"$1{_MARKER}$2{_MARKER}"
            )
        return regexp_replace(text, self.pattern, f"{_MARKER}$0{_MARKER}")


def generate_candidate_spans(
    docs: DataFrame,
    generators: Sequence[SpanGenerator],
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Return one row per span in each ``text``, or one row with null span columns if it has no matches.

    Spans from different generators may overlap. The output has ``passthrough_cols``, ``ROW_KEY_COLUMNS``, the
    ``generator`` index, the span's ``kind`` and ``value``, its ``before`` and ``after`` context (truncated at the same
    generator's adjacent spans), and the helper columns required by ``add_span_offsets``.
    """
    prefilters = list(dict.fromkeys(generator.clue for generator in generators))
    df = docs.select(
        *passthrough_cols,
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
        monotonically_increasing_id().alias("row"),
        replace(col("text"), lit(_MARKER), lit(_STAND_IN)).alias("text"),
        array(
            *(
                col("text").rlike(pattern) if pattern else lit(True)
                for pattern in prefilters
            )
        ).alias("clues"),
    )

    def split_on_matches(index: int, generator: SpanGenerator) -> Column:
        passes_prefilter = col("clues")[prefilters.index(generator.clue)]
        parts = when(passes_prefilter, F.split(generator.fenced(col("text")), _MARKER))
        return struct(
            lit(index).alias("generator"),
            lit(generator.kind).alias("kind"),
            parts.alias("parts"),
        )

    def build_span(part_index: Column) -> Column:
        gap, value, next_gap = (
            col("parts")[part_index + shift] for shift in (-1, 0, 1)
        )
        return struct(
            part_index.alias("turn"),
            length(gap).alias("gap"),
            length(value).alias("length"),
            value.alias("value"),
            right(gap, lit(CONTEXT_LENGTH)).alias("before"),
            left(next_gap, lit(CONTEXT_LENGTH)).alias("after"),
        )

    splits = array(
        *(
            split_on_matches(index, generator)
            for index, generator in enumerate(generators)
        )
    )
    df = df.select(
        "*", inline_outer(F.filter(splits, lambda split: size(split["parts"]) > 1))
    )
    match_indices = sequence(lit(1), array_size("parts") - 2, lit(2))
    return (
        df.drop("text", "clues")
        .select("*", inline_outer(transform(match_indices, build_span)))
        .drop("parts")
    )


def add_span_offsets(spans: DataFrame) -> DataFrame:
    """Add ``start`` and exclusive ``end`` offsets in code points. Requires all of a generator's spans for each row.

    Spans from the same input row are co-located, so a later grouping by ``ROW_KEY_COLUMNS`` needs no extra shuffle.
    Duplicate texts stay spread out according to their source partitions.
    """
    running_window = (
        Window.partitionBy(*ROW_KEY_COLUMNS, "generator")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = spans.repartition(*ROW_KEY_COLUMNS[:2]).withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    return with_end.withColumn("start", col("end") - col("length")).drop(
        "turn", "gap", "length"
    )


def is_covered(is_selected: Column, *tie_breakers: Column) -> Column:
    """Return whether a span is contained in another span of the same input row that satisfies ``is_selected``.

    Requires offsets from ``add_span_offsets``. Spans with identical offsets are ordered by ``tie_breakers``.
    """
    outer_first = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy(
        "start", desc("end"), *tie_breakers, "generator"
    )
    max_prev_end = F.max(when(is_selected, col("end"))).over(
        outer_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(max_prev_end >= col("end"), lit(False))
