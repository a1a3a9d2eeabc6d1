"""Maintain one current row per customer from staged records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lower, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning.normalize import filter_identified_customers
from tallyhouse.functions.text import is_blank, trim_columns, trim_to_null
from tallyhouse.sources.folder import ParquetFolder
from tallyhouse.sources.warehouse import Load, Warehouse
from tallyhouse.streaming.sinks import UpsertTable, follow
from tallyhouse.streaming.tables import LIVE_CUSTOMER_REJECTS, LIVE_CUSTOMERS
from tallyhouse.tables import STG_CUSTOMERS

_ATTRIBUTE_COLUMNS = ("customer_name", "email", "phone", "city", "country")


def _get_latest_customers(customers: DataFrame) -> DataFrame:
    """Return each customer's latest staged attributes and earliest load timestamp."""
    latest_record = F.max(struct(*STG_CUSTOMERS.key, *_ATTRIBUTE_COLUMNS))
    merged = customers.groupBy("customer_id").agg(
        latest_record.alias("newest"), F.min("first_loaded").alias("first_loaded")
    )
    return merged.select("customer_id", "newest.*", "first_loaded")


CURRENT_CUSTOMERS = UpsertTable(LIVE_CUSTOMERS, _get_latest_customers)


def follow_customers(
    warehouse: Warehouse, feeds: ParquetFolder, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming customers without overwriting newer records; quarantine rows missing an ID or name."""

    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> Load:
        if not warehouse.has_reached(LIVE_CUSTOMER_REJECTS, micro_batch_id):
            reason = when(is_blank("source_id"), "NO_ID").when(
                is_blank("customer_name"), "NO_NAME"
            )
            rejects = batch_df.withColumn("reason", reason).filter(isnotnull("reason"))
            warehouse.append(LIVE_CUSTOMER_REJECTS, rejects, mark=micro_batch_id)
            warehouse.compact(LIVE_CUSTOMER_REJECTS)
        valid_customers = (
            filter_identified_customers(batch_df)
            .withColumns(
                {
                    **trim_columns(*_ATTRIBUTE_COLUMNS),
                    "email": lower(trim_to_null("email")),
                }
            )
            .withColumnsRenamed(
                {"source_id": "customer_id", "load_timestamp": "first_loaded"}
            )
        )
        return CURRENT_CUSTOMERS.upsert(
            warehouse, _get_latest_customers(valid_customers), micro_batch_id
        )

    return follow(
        warehouse, feeds.stream(STG_CUSTOMERS), LIVE_CUSTOMERS, upsert_batch, every
    )
