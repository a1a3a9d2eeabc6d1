"""Customer and product history tables (Type 2 slowly changing dimensions)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, date_format, date_sub, lit, lower

from tallyhouse.cleaning.normalize import (
    filter_identified_customers,
    filter_identified_products,
)
from tallyhouse.control.run import Run, StepResult
from tallyhouse.functions.codes import CUSTOMER_TYPES
from tallyhouse.functions.dates import to_date
from tallyhouse.functions.money import nulls_to_zero
from tallyhouse.functions.text import strict_flag, trim_columns, trim_to_null
from tallyhouse.operators.history import build_scd2_versions
from tallyhouse.operators.ranking import latest
from tallyhouse.sources.folder import TableSource
from tallyhouse.sources.table import Table
from tallyhouse.staging.layer import filter_after_batch
from tallyhouse.tables import (
    CUSTOMER_HISTORY,
    CUSTOMER_STATES,
    PRODUCT_HISTORY,
    PRODUCT_STATES,
    STG_CUSTOMERS,
    STG_PRODUCTS,
)

# History tables are partitioned by the month of end_date. Current versions fall in the last possible month.
_ENDED_PREFIX = "ended."


@dataclass(frozen=True)
class Scd2History:
    """An SCD Type 2 table and the transformation that derives its tracked columns from staged rows.

    ``states`` stores the latest state of each key per load date. This makes the history independent of batch
    boundaries, load order and staging purges. It is needed because a second batch on the same day can revert
    a version, and late-arriving data can split one.
    """

    table: Table
    states: Table
    source: Table
    tracked: tuple[str, ...]
    observe: Callable[[DataFrame], DataFrame]

    @property
    def key(self) -> str:
        """The business key column of the history table."""
        return self.table.key[0]

    def daily_states(self, staged: DataFrame) -> DataFrame:
        """Return the latest tracked values for each key and load date."""
        states_df = self.observe(staged).withColumn(
            "load_day", to_date("load_timestamp")
        )
        return self._last_of_day(states_df.select(self.states.columns))

    def update(self, run: Run, staging: TableSource) -> StepResult:
        """Incrementally load the batches staged after the history's last load, plus the current run's batch."""
        return self.load(
            run,
            filter_after_batch(
                staging.read(self.source), run.settled_batch(self.table)
            ),
        )

    def load(self, run: Run, staged: DataFrame) -> StepResult:
        """Merge newly staged rows into the history, rebuilding versions only for the affected keys.

        A state cannot change a version that ended before ``load_day - 1``. Versions are therefore partitioned by
        end month, and partitions before the month of the earliest such date are neither read nor written.
        """
        warehouse = run.warehouse
        with run.step(f"update_{self.table.name}", self.table, "MERGE") as step:
            existing_states_df = warehouse.read_if_exists(self.states)
            metrics = {
                "first_month": F.min(_end_month_partition(date_sub("load_day", 1)))
            }
            states_write = warehouse.write(
                self.states, self.daily_states(staged), measures=metrics
            )
            existing_partitions = {
                part.partition for part in warehouse.version(self.table).parts
            }
            pruned_partitions = _months_before(
                existing_partitions, states_write.measures["first_month"]
            )
            states_df = states_write.read()
            affected_keys_df = states_df.select(self.key).distinct()
            if existing_states_df is not None:
                states_df = self._last_of_day(
                    existing_states_df.join(
                        affected_keys_df, self.key, "left_semi"
                    ).unionByName(states_df)
                )
            rebuilt_df = build_scd2_versions(
                states_df, self.key, "load_day", self.tracked
            ).withColumn("redone", lit(True))
            unaffected_df = warehouse.read(
                self.table, existing_partitions - pruned_partitions
            ).join(affected_keys_df, self.key, "left_anti")
            end_month = _end_month_partition(col("end_date"))
            history_df = rebuilt_df.filter(
                ~end_month.isin(pruned_partitions)
            ).unionByName(unaffected_df, allowMissingColumns=True)
            history_write = warehouse.write(
                self.table,
                history_df,
                partition=end_month,
                measures={"redone": count("redone")},
            )
            # If the run fails between these two publishes, a retry is safe: it only appends duplicate states.
            warehouse.publish(self.states, states_write.parts, replacing=())
            warehouse.publish(
                self.table,
                history_write.parts,
                replacing=existing_partitions - pruned_partitions,
                mark=run.batch_id,
            )
            warehouse.compact(self.states)
            step.rows = history_write.measures["redone"]
        return step

    def _last_of_day(self, states_df: DataFrame) -> DataFrame:
        return latest(states_df, [self.key, "load_day"], self.source.key)


def _end_month_partition(end_date: Column) -> Column:
    return concat(lit(_ENDED_PREFIX), date_format(end_date, "yyyyMM"))


def _months_before(partitions: set[str], cutoff_month: str | None) -> set[str]:
    """Return the monthly partitions before ``cutoff_month``, or all of them if it is None."""
    return {
        name
        for name in partitions
        if name.startswith(_ENDED_PREFIX)
        and (cutoff_month is None or name < cutoff_month)
    }


def _customer_values(staged: DataFrame) -> DataFrame:
    normalized_columns = {
        "customer_id": col("source_id"),
        "email": lower(trim_to_null("email")),
        **trim_columns("phone", "city"),
        "customer_type": CUSTOMER_TYPES.standardize("customer_type"),
    }
    return filter_identified_customers(staged).withColumns(normalized_columns)


def _product_values(staged: DataFrame) -> DataFrame:
    normalized_columns = {
        **nulls_to_zero("unit_cost", "unit_price"),
        "is_discontinued": strict_flag("is_discontinued"),
    }
    return filter_identified_products(staged).withColumns(normalized_columns)


CUSTOMERS = Scd2History(
    CUSTOMER_HISTORY,
    CUSTOMER_STATES,
    source=STG_CUSTOMERS,
    tracked=("email", "phone", "city", "customer_type"),
    observe=_customer_values,
)
PRODUCTS = Scd2History(
    PRODUCT_HISTORY,
    PRODUCT_STATES,
    source=STG_PRODUCTS,
    tracked=("unit_cost", "unit_price", "is_discontinued"),
    observe=_product_values,
)
