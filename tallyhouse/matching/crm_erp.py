"""Link ERP customers to CRM accounts by exact match on location and fuzzy match on name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, lit, lower, struct, when

from tallyhouse.functions.text import is_not_blank, trim_to_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.similarity import edit_distance_join
from tallyhouse.session import materialize

MAX_EDITS = 2
LOCATION_COLUMNS = ("city", "postal_code")
MATCH_COLUMNS = (*LOCATION_COLUMNS, "name")


def link_customers(
    accounts: DataFrame, erp_customers: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return the closest CRM account, its edit distance and the number of candidate accounts for each matched ERP id.

    Only distinct match keys (location and name) are compared, and ids that share a key are grouped into a pool.
    This avoids a Cartesian product of ids for common names or densely populated postal codes.
    """
    crm = _distinct_entries(accounts, "account_id", "city", "postal_code", "name")
    erp = _distinct_entries(erp_customers, "kunnr", "ort01", "pstlz", "kunnm")
    entries = materialize(
        _add_match_pool(crm, "CRM").unionByName(_add_match_pool(erp, "ERP")),
        "customer-entries",
    )
    crm = entries.filter("system = 'CRM'").selectExpr(
        *LOCATION_COLUMNS, "name AS crm_name", "pool AS crm_pool", "id"
    )
    erp = entries.filter("system = 'ERP'").selectExpr(
        *LOCATION_COLUMNS, "name AS erp_name", "pool AS erp_pool", "id AS kunnr"
    )

    matches = edit_distance_join(
        erp,
        crm,
        LOCATION_COLUMNS,
        probe_text="erp_name",
        entry_text="crm_name",
        max_edits=max_edits,
    )
    crm_pools = crm.groupBy(*LOCATION_COLUMNS, "crm_name", "crm_pool").agg(
        F.min("id").alias("id"), count("*").alias("size")
    )
    pairs = lookup_join(
        matches, crm_pools, [*LOCATION_COLUMNS, "crm_name"], "inner", is_large=True
    )
    pairs = lookup_join(
        pairs,
        erp.drop("kunnr").distinct(),
        [*LOCATION_COLUMNS, "erp_name"],
        "inner",
        is_large=True,
    )
    best_matches = (
        pairs.groupBy("erp_pool", "crm_pool", "id", "size")
        .agg(F.min("edit_distance").alias("edit_distance"))
        .groupBy("erp_pool")
        .agg(
            F.min(struct("edit_distance", "id")).alias("best"),
            F.sum("size").alias("candidates"),
        )
    )
    linked = lookup_join(
        erp.select("kunnr", "erp_pool").distinct(),
        best_matches,
        ["erp_pool"],
        "inner",
        is_large=True,
    )
    return linked.selectExpr(
        "kunnr", "best.id AS account_id", "best.edit_distance", "candidates"
    )


def _distinct_entries(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Return distinct pairs of id and normalized match key, dropping those with any null or blank field."""
    match_key = [
        lower(trim_to_null(column)).alias(name)
        for column, name in zip(columns, MATCH_COLUMNS)
    ]
    return (
        df.filter(is_not_blank(id_column))
        .select(col(id_column).alias("id"), *match_key)
        .dropna()
        .distinct()
    )


def _add_match_pool(entries: DataFrame, system: str) -> DataFrame:
    """Add a ``pool`` column that groups ids with the same matches: the match key, or the id if it has several keys."""
    multi_key_ids = (
        entries.groupBy("id").agg(count("*").alias("entries")).filter("entries > 1")
    )
    pool = when(isnull("entries"), array(*MATCH_COLUMNS)).otherwise(array("id"))
    return lookup_join(entries, multi_key_ids, ["id"]).select(
        "id", *MATCH_COLUMNS, pool.alias("pool"), lit(system).alias("system")
    )
