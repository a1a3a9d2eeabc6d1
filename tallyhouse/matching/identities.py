"""Identity resolution: assign one master id to customer ids transitively linked by shared emails or phones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    contains,
    count,
    explode,
    lit,
    lower,
    trim,
    when,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.text import extract_digits, is_not_blank
from tallyhouse.functions.validators import is_valid_phone
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join

# Contacts shared by more ids than this are treated as placeholders (e.g. 000-000-0000) and do not link ids.
MAX_IDS_PER_CONTACT = 20


def normalize_email(email: ColumnOrName) -> Column:
    """Return the trimmed, lowercased email, or null if it has no @."""
    return when(contains(email, lit("@")), lower(trim(email)))


def normalize_phone(phone: ColumnOrName) -> Column:
    """Return the digits of a phone number, or null unless there are exactly ten."""
    return when(is_valid_phone(phone), extract_digits(phone))


def resolve_identities(
    staged_customers: DataFrame, max_ids_per_contact: int = MAX_IDS_PER_CONTACT
) -> DataFrame:
    """Return each customer id with its master id (the minimum id in its connected component) and group size."""
    customers = staged_customers.filter(is_not_blank("source_id"))
    contact = explode(array(normalize_email("email"), normalize_phone("phone")))
    contacts = customers.select("source_id", contact.alias("contact")).dropna()
    distinct_contacts = contacts.distinct()
    shared_contacts = (
        distinct_contacts.groupBy("contact")
        .agg(F.min("source_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_ids_per_contact))
    )
    # Link each id to the minimum id sharing the contact, which connects them all with one edge per id.
    edges = lookup_join(
        distinct_contacts, shared_contacts, ["contact"], "inner", skewed_like=contacts
    ).select("source_id", "first_holder")
    components = connected_components(edges).toDF("source_id", "master_id")
    group_sizes = components.groupBy("master_id").agg(
        (count("*") + 1).alias("group_size")
    )
    identities = (
        customers.select("source_id")
        .distinct()
        .join(components, "source_id", "left")
        .withColumn("master_id", coalesce("master_id", "source_id"))
    )
    return lookup_join(
        identities, group_sizes, ["master_id"], skewed_like=components
    ).fillna({"group_size": 1})
