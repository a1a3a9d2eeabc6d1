"""Customer matching queries over source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.matching.crm_erp import MAX_EDITS, link_customers
from tallyhouse.matching.identities import resolve_identities
from tallyhouse.matching.linkage import score_customer_pairs
from tallyhouse.sources.folder import Source, resolve_source
from tallyhouse.tables import CRM_ACCOUNTS, ERP_CUSTOMERS, STG_CUSTOMERS


def match_crm_erp_customers(
    spark: SparkSession, source: Source, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match ERP customers to CRM accounts with the same location and a name edit distance of at most ``max_edits``."""
    extracts = resolve_source(spark, source)
    return link_customers(
        extracts.read(CRM_ACCOUNTS), extracts.read(ERP_CUSTOMERS), max_edits
    )


def resolve_customer_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Group staged customer ids that are transitively linked by shared emails or phones."""
    return resolve_identities(resolve_source(spark, source).read(STG_CUSTOMERS))
