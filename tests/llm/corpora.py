"""Small test corpora. All texts, addresses, numbers and credentials in this directory are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": ("th", "er", "on", "an", "ing", "ly", "sh", "ou", "wh", "ed"),
    "de": ("sch", "ein", "ung", "ber", "ü", "keit", "ge", "ß", "au", "pf"),
    "ru": ("про", "ст", "ни", "ов", "ка", "ре", "ль", "же", "ды", "ча"),
}
# Texts that tend to break text processing.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "x",
    "12 34 !?",
    "  two  spaces   and\ttabs \n line\r\nbreaks\n\n\nend ",
    "é à ß İ ǅ   no break 　 \u0085 x",
    "漢字のテキスト、空白なし。 한국어 글 हिन्दी पाठ",
    "emoji 🙂👩‍👩‍👧 and \x00 \x01 \x1f controls �",
    "don't, it's we'll... 'quoted' a.b,c",
    "w" * 3000,
)
# Intermediate and output column names that may collide with columns in a caller's DataFrame.
CONFLICTING_COLUMNS = (
    "doc",
    "version",
    "row",
    "own",
    "cut",
    "first",
    "features",
    "node",
    "kind",
    "value",
    "start",
    "end",
    "a.b",
)


def generate_text(rng: Random, num_words: int, language: str = "en") -> str:
    """Generate synthetic words from a language's syllables, varied enough to avoid accidental duplicates."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def preserves_conflicting_columns(records: Iterable[dict]) -> bool:
    """Return whether the ``CONFLICTING_COLUMNS`` values are unchanged in every record."""
    return all(
        record[name] == name for record in records for name in CONFLICTING_COLUMNS
    )
