"""Preview of a load's output, so that quality checks can run before the warehouse is written."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.cleaning.entities import current_customers, with_quality_metrics
from tallyhouse.reporting.facts import accepted, assess_staged
from tallyhouse.session import materialize
from tallyhouse.sources.folder import TableSource
from tallyhouse.sources.table import Table
from tallyhouse.staging.layer import StagedData
from tallyhouse.tables import CLEAN_CUSTOMERS, CLEAN_ORDERS, FACT_SALES, STG_CUSTOMERS


class WarehousePreview:
    """A table source that derives the warehouse columns needed by the quality checks from staging data.

    Set ``one_pass`` for checks that read both the clean orders and the facts. It computes the order lines
    once and materializes their amounts in scratch storage.
    """

    def __init__(self, staging: TableSource, *, one_pass: bool = False) -> None:
        order_lines = assess_staged(StagedData.read(staging)).select(
            "customer_sk", "product_sk", "total_amount", "reason"
        )
        self._staging = staging
        self._lines = (
            materialize(order_lines, "previewed-lines") if one_pass else order_lines
        )

    def read(self, table: Table) -> DataFrame:
        """Return the current rows a previewed table would have after an initial load; read other tables unchanged."""
        if table is CLEAN_CUSTOMERS:
            return with_quality_metrics(
                current_customers(self._staging.read(STG_CUSTOMERS))
            )
        if table is CLEAN_ORDERS:
            return self._lines.selectExpr(
                "total_amount AS final_amount", "'N' AS is_duplicate"
            ).dropna()
        if table is FACT_SALES:
            return accepted(self._lines)
        return self._staging.read(table)
