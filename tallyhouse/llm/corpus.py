"""Shared helpers for corpus operators: document keys, result columns and sampling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, transform, xxhash64

# Composite key of document id and text hash, so that different texts with the same id stay distinct.
DOC_KEY = ["doc", "version"]
# Sentinel for null document ids, which makes them sort last.
MAX_LONG = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` of each document, followed by ``columns``."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_LONG))
    return docs.select(doc_id.alias("doc"), xxhash64("text").alias("version"), *columns)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and pack all input columns into a ``row`` struct to avoid column name collisions."""
    return select_with_key(docs, F.struct("*").alias("row"))


def join_texts(texts_df: DataFrame, metadata_df: DataFrame, how: str) -> DataFrame:
    """Join wide text rows to the narrow ``metadata_df``, which has one row per ``DOC_KEY``.

    A shuffle hash join avoids sorting the texts. The metadata grows with the corpus, so it is never broadcast.
    """
    return texts_df.join(metadata_df.hint("shuffle_hash"), DOC_KEY, how)


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the named fields of ``struct`` as columns, overwriting same-named columns and leaving others unchanged."""
    return df.withColumn(names[0], struct).withColumns(
        {name: col(names[0])[name] for name in names}
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it per array element."""
    return transform(array(value), func)[0]


def content_hash(df: DataFrame) -> Column:
    """Return a deterministic, pseudorandom hash of each row's content in the range [0, 2**53)."""
    return pmod(xxhash64(*df.columns), lit(2**53))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, selected and ordered by content hash. Inputs within the limit keep all rows."""
    row_hash = content_hash(df)
    fraction = min(1.0, max_rows / max(df.count(), 1))
    return df.filter(row_hash < fraction * 2**53).orderBy(row_hash).limit(max_rows)
