"""Test customer matching against brute-force results and known duplicates. All customer data is synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from tallyhouse.matching import queries
from tallyhouse.matching.crm_erp import link_customers
from tallyhouse.matching.identities import resolve_identities
from tallyhouse.matching.linkage import score_customer_pairs
from tallyhouse.tables import CRM_ACCOUNTS, ERP_CUSTOMERS, STG_CUSTOMERS
from tests.made_up import make_customer
from tests.support import make_df, rows_of, write_folder


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def find_links_by_brute_force(folder):
    def group_by_location(table, *columns):
        blocks = defaultdict(set)
        for row in pq.read_table(
            f"{folder}/{table.name}.parquet", columns=list(columns)
        ).to_pylist():
            identifier, name, *location = (
                (value or "").strip(" ").lower() for value in row.values()
            )
            if all((identifier, name, *location)):
                blocks[tuple(location)].add((row[columns[0]], name))
        return blocks

    accounts = group_by_location(
        CRM_ACCOUNTS, "account_id", "name", "city", "postal_code"
    )
    matches = defaultdict(list)
    for location, customers in group_by_location(
        ERP_CUSTOMERS, "kunnr", "kunnm", "ort01", "pstlz"
    ).items():
        for kunnr, name in customers:
            distances = [
                (edit_distance(name, account_name), account)
                for account, account_name in accounts[location]
            ]
            matches[kunnr] += [
                (edits, account) for edits, account in distances if edits <= 2
            ]
    return sorted(
        (kunnr, *min(candidates)[::-1], len({account for _, account in candidates}))
        for kunnr, candidates in matches.items()
        if candidates
    )


@pytest.fixture
def crowded_folder(spark, tmp_path):
    """Write customers that all share one location, with many duplicate names and some IDs with multiple names."""
    rng = random.Random(7)

    def make_records(*columns):
        names = [
            "".join(rng.choices("abé", k=rng.randrange(3, 9))) for _ in range(250)
        ] + ["same name"] * 60
        return [
            dict(zip(columns, (str(rng.randrange(400)), name, "Norby", "12345")))
            for name in names
        ]

    rows_by_table = {
        CRM_ACCOUNTS: make_records("account_id", "name", "city", "postal_code"),
        ERP_CUSTOMERS: make_records("kunnr", "kunnm", "ort01", "pstlz"),
    }
    return write_folder(tmp_path, rows_by_table)


@pytest.mark.parametrize("tables", ["sample", "odd", "crowded", "empty"])
def test_links_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(f"{tables}_folder")
    assert rows_of(
        queries.match_crm_erp_customers(spark, folder)
    ) == find_links_by_brute_force(folder)


def test_name_shared_by_many_ids_does_not_cause_join_explosion(spark):
    customers_df = spark.range(50_000).selectExpr(
        "string(id)", "'Ana Ruiz'", "'Norby'", "'12345'"
    )
    links_df = link_customers(
        customers_df.toDF("account_id", "name", "city", "postal_code"),
        customers_df.toDF("kunnr", "kunnm", "ort01", "pstlz"),
    )
    assert rows_of(
        links_df.groupBy("account_id", "edit_distance", "candidates").count()
    ) == [("0", 0, 50_000, 50_000)]


def test_identity_resolution_is_transitive_and_ignores_placeholders(spark):
    chain = [
        make_customer(
            f"A{n:03}", email=f"{n // 2}@example.com", phone=f"555010{(n + 1) // 2:04}"
        )
        for n in range(200)
    ]
    shared_email = [
        make_customer(f"B{n:03}", email=" Family@example.com", phone=None)
        for n in range(20)
    ]
    placeholder_phone = [
        make_customer(f"C{n:03}", email=None, phone="000-000-0000") for n in range(21)
    ]
    clusters_df = (
        resolve_identities(
            make_df(spark, STG_CUSTOMERS, chain + shared_email * 2 + placeholder_phone)
        )
        .drop("source_id")
        .distinct()
    )
    assert rows_of(clusters_df) == [
        ("A000", 200),
        ("B000", 20),
        *((f"C{n:03}", 1) for n in range(21)),
    ]


def test_scoring_finds_known_duplicates_with_high_precision_and_recall(spark):
    rng = random.Random(8)

    def make_words(count):
        return ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(count)]

    def add_typo(text):
        position = rng.randrange(len(text))
        return text[:position] + "q" + text[position + 1 :]

    first_names = make_words(40)
    last_names = make_words(120)
    streets = make_words(200)
    cities = make_words(30)
    customers = [
        {
            "customer_name": f"{rng.choice(first_names)} {rng.choice(last_names)}",
            "address": f"{rng.randrange(99)} {rng.choice(streets)} road",
            "city": cities[i % 30],
            "zip_code": str(10_000 + i % 90),
            "email": f"{make_words(1)[0]}@example.com",
            "phone": str(rng.randrange(10**9, 10**10)),
        }
        for i in range(3_000)
    ]
    records = [
        make_customer(str(i), source_system="CRM", **customer)
        for i, customer in enumerate(customers)
    ]
    for i, customer in enumerate(customers[:600]):
        typos = {
            field: add_typo(customer[field])
            for field in ("customer_name", "address")
            if rng.random() < 0.4
        }
        null_fields = {
            field: None for field in ("email", "phone") if rng.random() < 0.4
        }
        records.append(
            make_customer(
                str(i), source_system="ERP", **(customer | typos | null_fields)
            )
        )

    matches = (
        score_customer_pairs(make_df(spark, STG_CUSTOMERS, records))
        .filter("recommendation = 'MATCH'")
        .collect()
    )
    true_positives = sum(pair.source_id_a == pair.source_id_b for pair in matches)
    assert true_positives >= 0.98 * len(matches) and true_positives >= 0.95 * 600


def test_every_pair_matching_a_blocking_rule_is_scored(spark):
    rng = random.Random(9)
    value_pools = {
        "customer_name": [
            f"{first_name} {last_name}"
            for first_name in "abcde"
            for last_name in "vwxyz"
        ],
        "address": [*(f"{i} elm st" for i in range(12)), None],
        "city": [*"klmnop", None],
        "zip_code": [*map(str, range(9)), None],
        "email": [
            *(f"{i}@example.com" for i in range(40)),
            *["none@example.com", None] * 12,
        ],
        "phone": [*(f"555010{i:04}" for i in range(60)), *["0000000000", None] * 20],
    }
    customers = [
        {field: rng.choice(pool) for field, pool in value_pools.items()}
        for _ in range(200)
    ]
    customers += customers[:3] * 2

    def get_blocking_keys(customer):
        name, street, city, zip_code, email, phone = customer.values()
        contacts = {"email": email, "phone": phone}
        rare_contact_keys = [
            (value,)
            for field, value in contacts.items()
            if sum(record[field] == value for record in customers) <= 20
        ]
        composite_keys = [
            *((name, value) for value in (email, phone, city, street)),
            (street, city),
        ]
        return {
            key
            for key in (
                *rare_contact_keys,
                *composite_keys,
                *((zip_code, token) for token in name.split()),
            )
            if None not in key
        }

    blocking_keys = list(map(get_blocking_keys, customers))
    customers_df = make_df(
        spark,
        STG_CUSTOMERS,
        [make_customer(f"{i:03}", **customer) for i, customer in enumerate(customers)],
    )
    expected = [
        (f"{a:03}", f"{b:03}")
        for a, b in combinations(range(len(customers)), 2)
        if blocking_keys[a] & blocking_keys[b]
    ]
    assert (
        rows_of(score_customer_pairs(customers_df), "source_id_a", "source_id_b")
        == expected
    )


def test_scoring_downweights_common_contacts_and_groups_identical_records(spark):
    identical_records = [
        make_customer(
            f"W{i:04}", customer_name="walk in", email="none@example.com", phone=None
        )
        for i in range(3000)
    ]
    emails = {"rare": "own@example.com", "common": "none@example.com"}
    paired_records = [
        make_customer(key + side, customer_name=key, email=emails[key], phone=None)
        for key in emails
        for side in "ab"
    ]
    scores_df = score_customer_pairs(
        make_df(spark, STG_CUSTOMERS, identical_records + paired_records)
    )
    pairs = rows_of(scores_df, "source_id_a", "email_agreement", "match_probability")
    assert [pair[:2] for pair in pairs] == [
        *[("W0000", "EQUAL")] * 2999,
        ("commona", "EQUAL"),
        ("rarea", "EQUAL"),
    ]
    assert pairs[-2][2] < pairs[-1][2]
