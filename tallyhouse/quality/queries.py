"""Data quality reports on a source's tables. Metrics and alerts are written to a scratch warehouse."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when
from tallyhouse.control.run import AS_OF, Run
from tallyhouse.functions.codes import (
    CATEGORIES,
    CUSTOMER_TYPES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
)
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.text import is_not_blank
from tallyhouse.functions.validators import MINIMUM_MARKUP
from tallyhouse.operators.combine import union_by_name
from tallyhouse.quality import (
    checks,
    constraints,
    profiling,
    reconciliation,
    validation,
)
from tallyhouse.quality.preview import WarehousePreview
from tallyhouse.reporting.facts import assess_staged
from tallyhouse.sources.folder import Source, resolve_source
from tallyhouse.staging.layer import StagedData
from tallyhouse.tables import (
    EXTRACT_TABLES,
    PRODUCT_MASTER,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
)


def validate_customer_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each staged customer's email and phone number as valid or invalid."""
    return validation.validate_contacts(
        resolve_source(spark, source).read(STG_CUSTOMERS)
    )


def validate_postal_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each staged customer's postal code against its country's format."""
    return validation.validate_postal_code_formats(
        resolve_source(spark, source).read(STG_CUSTOMERS)
    )


def score_customer_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Score each staged customer on contact validity and field completeness."""
    return validation.compute_customer_scores(
        resolve_source(spark, source).read(STG_CUSTOMERS)
    )


def validate_order_ranges(
    spark: SparkSession,
    source: Source,
    run_time: datetime = AS_OF,
    limits: validation.OrderLimits = validation.ORDER_LIMITS,
) -> DataFrame:
    """Flag the staged order rows whose date, quantity, price or discount is missing or out of range."""
    return validation.validate_ranges(
        resolve_source(spark, source).read(STG_ORDERS), run_time.date(), limits
    )


def validate_product_pricing(
    spark: SparkSession, source: Source, minimum_markup: Decimal | int = MINIMUM_MARKUP
) -> DataFrame:
    """Check that each staged product is priced above cost and meets the minimum markup."""
    return validation.pricing_verdicts(
        resolve_source(spark, source).read(STG_PRODUCTS), minimum_markup
    )


def verify_line_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute the total and tax for each staged order row and return the mismatches."""
    return validation.find_amount_mismatches(
        resolve_source(spark, source).read(STG_ORDERS)
    )


def flag_duplicate_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the staged order rows that duplicate a row from an earlier batch on customer, order, date and amount."""
    return validation.flag_duplicates(resolve_source(spark, source).read(STG_ORDERS))


def standardize_customer_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged customer type variant with its standard type and row count."""
    customers = resolve_source(spark, source).read(STG_CUSTOMERS)
    return profiling.count_spelling_variants(
        customers, "customer_type", CUSTOMER_TYPES, "standard_type"
    )


def standardize_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged product category variant with its standard category and row count."""
    products = resolve_source(spark, source).read(STG_PRODUCTS)
    return profiling.count_spelling_variants(
        products, "category", CATEGORIES, "standard_category"
    )


def standardize_payment_methods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged payment method variant with its standard method, row count and total amount."""
    orders = resolve_source(spark, source).read(STG_ORDERS)
    total_amount = money_sum("total_amount").alias("total_amount")
    return profiling.count_spelling_variants(
        orders, "payment_method", PAYMENT_METHODS, "standard_method", total_amount
    )


def standardize_order_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged order status variant with its standard status, row count and distinct order count."""
    orders = resolve_source(spark, source).read(STG_ORDERS)
    order_count = count_distinct(when(is_not_blank("order_id"), col("order_id"))).alias(
        "order_count"
    )
    return profiling.count_spelling_variants(
        orders, "status", ORDER_STATUSES, "standard_status", order_count
    )


def profile_source_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every text column of the five extracts."""
    return profiling.profile_text_columns(resolve_source(spark, source), EXTRACT_TABLES)


def capture_product_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the product master with the latest staged records and return new, changed and deleted products."""
    tables = resolve_source(spark, source)
    return profiling.detect_product_changes(
        tables.read(PRODUCT_MASTER), tables.read(STG_PRODUCTS)
    )


def primary_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source primary keys that are missing, duplicated or shared by conflicting rows."""
    extracts = resolve_source(spark, source)
    return union_by_name(
        constraints.find_key_violations(extracts.read(table), table)
        for table in EXTRACT_TABLES
        if table.key
    )


def foreign_key_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order, customer and product IDs in the source and staging tables that have no parent row."""
    return constraints.find_orphan_keys(
        resolve_source(spark, source), constraints.SOURCE_FOREIGN_KEYS
    )


def schema_conformance(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source values that are too long for their staging columns."""
    return constraints.build_length_report(
        resolve_source(spark, source), constraints.SOURCE_MAX_LENGTHS
    )


def validate_staged_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Check that at least 95 percent of the staged customers have a name and a valid email or phone."""
    return checks.check_reachability(Run.scratch(spark), resolve_source(spark, source))


def summarize_staging(spark: SparkSession, source: Source) -> DataFrame:
    """Return staging row counts, with a warning flag set if too few customers have both a name and an ID."""
    return checks.staging_summary(StagedData.read(resolve_source(spark, source)))


def check_data_quality(
    spark: SparkSession,
    source: Source,
    table_name: str = checks.ALL_TABLES,
    threshold: Decimal | int = checks.PASS_THRESHOLD,
) -> DataFrame:
    """Check the completeness of the three staging tables, the clean customers and the sales facts."""
    preview = WarehousePreview(resolve_source(spark, source))
    return checks.check_completeness(
        Run.scratch(spark), preview, table_name, threshold
    ).result


def reconcile_staging_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Compare staging and clean row counts per batch; alert if the customer count variance exceeds 5 percent."""
    return reconciliation.reconcile_counts(
        Run.scratch(spark), resolve_source(spark, source)
    ).result


def reconcile_clean_reporting(spark: SparkSession, source: Source) -> DataFrame:
    """Compare line counts and revenue of clean orders and facts; alert if the revenue variance exceeds 1 percent."""
    return reconciliation.reconcile_revenue(
        Run.scratch(spark),
        WarehousePreview(resolve_source(spark, source), one_pass=True),
    ).result


def explain_revenue_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the variance between clean and reported revenue by order month and rejection reason."""
    return reconciliation.summarize_revenue_by_outcome(
        assess_staged(StagedData.read(resolve_source(spark, source)))
    )
