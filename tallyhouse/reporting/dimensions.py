"""Build and upsert the customer and product dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, expr, isnotnull, lit

from tallyhouse.control.run import Run
from tallyhouse.functions.dates import timestamp
from tallyhouse.functions.money import MONEY_SUM
from tallyhouse.operators.merge import KEPT, UNCHANGED, is_written, upsert
from tallyhouse.sources.folder import TableSource
from tallyhouse.sources.table import Table
from tallyhouse.tables import DIM_CUSTOMER, DIM_PRODUCT


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension whose rows are updated only when a ``tracked`` column changes.

    The columns in ``following`` are updated along with the tracked ones; all others keep their initial value.
    """

    table: Table
    surrogate: str
    tracked: tuple[str, ...]
    following: tuple[str, ...]

    def changing(self, star_schema: TableSource, incoming_df: DataFrame) -> DataFrame:
        """Return the keys of the incoming rows that a load would insert or update."""
        key = self.table.key
        target_df, source_df = (
            df.select(*key, *self.tracked)
            for df in (star_schema.read(self.table), incoming_df)
        )
        return (
            upsert(target_df, source_df, key, when_differs=self.tracked)
            .filter(is_written())
            .select(*key)
        )

    def load(self, run: Run, incoming_df: DataFrame) -> DataFrame:
        """Upsert the incoming rows into the stored dimension and return the result with ``merge_action``."""
        table = self.table
        audit_columns = {
            "created_date": timestamp(run.time),
            "changed_batch_id": lit(run.batch_id),
        }
        with run.step(f"merge_{table.name}", table, "MERGE") as step:
            defaults = {
                name: expr(value).cast(table.types[name])
                for name, value in table.defaults.items()
            }
            merged_df = upsert(
                run.warehouse.read_if_exists(table),
                incoming_df.withColumns(
                    {**defaults, **audit_columns, "effective_date": lit(run.day)}
                ),
                table.key,
                update=(*self.tracked, *self.following, "changed_batch_id"),
                when_differs=self.tracked,
                surrogate=self.surrogate,
            )
            metrics = {"written": count_if(is_written())}
            write_result = run.warehouse.replace(
                table, merged_df, mark=run.batch_id, measures=metrics
            )
            step.rows = write_result.measures["written"]
        return (
            write_result.read()
            .drop(*audit_columns)
            .replace(KEPT, UNCHANGED, "merge_action")
        )


CUSTOMERS = Dimension(
    DIM_CUSTOMER,
    surrogate="customer_sk",
    tracked=("email", "phone", "city", "customer_type"),
    following=(
        "state",
        "country",
        "last_order_date",
        "total_lifetime_value",
        "order_count",
    ),
)
PRODUCTS = Dimension(
    DIM_PRODUCT,
    surrogate="product_sk",
    tracked=("unit_cost", "unit_price", "is_discontinued"),
    following=("margin_percent",),
)


def with_order_profile(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Add each customer's first and last order date, lifetime value and order count from priced order lines.

    All order statuses are included. Lines are aggregated before the join, so each customer matches at most one row.
    """
    profiles = (
        order_lines.filter(isnotnull("final_amount"))
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("final_amount").cast(MONEY_SUM).alias("total_lifetime_value"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    return customers.join(profiles, "customer_id", "left").fillna({"order_count": 0})


def build_customer_members(
    clean_customers: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Build customer dimension rows from clean customers and their order aggregates."""
    return with_order_profile(select_customer_attributes(clean_customers), order_lines)


def select_customer_attributes(clean_customers: DataFrame) -> DataFrame:
    """Select and rename the clean customer columns used by the customer dimension."""
    return clean_customers.selectExpr(
        "source_customer_id AS customer_id",
        "customer_name",
        "email",
        "phone",
        "city",
        "state",
        "country",
        "customer_type_standardized AS customer_type",
        "source_system",
    )


def build_product_members(clean_products: DataFrame) -> DataFrame:
    """Build product dimension rows from clean products."""
    return clean_products.selectExpr(
        "source_product_id AS product_id",
        "product_name",
        "category_standardized AS category",
        "subcategory",
        "unit_cost",
        "unit_price",
        "margin_percent",
        "supplier_id",
        "is_discontinued",
    )
