"""Read and write CSV files with a header (RFC 4180), preserving field values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.table import Table

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files to the new directory ``path``. Nulls are written as empty fields."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files with the table's declared schema, keeping the raw text of malformed records in ``record_text``.

    Empty strings are read as null. A header that does not match the schema fails the read. Fields may contain
    line breaks, so files are not splittable: deliver a large extract as multiple files.
    """
    reader = spark.read.schema(f"{table.ddl}, record_text string").options(
        **CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="record_text",
    )
    return reader.csv(path)
