"""Synthetic input rows for the tests. All names, addresses, contact details and messages are fictitious."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from tallyhouse import tables
from tallyhouse.sources.table import Table

BLANKS = [None, "", "  "]
CUSTOMER_IDS = [
    *(f"C{number}" for number in range(24)),
    "c1",
    "C1 ",
    "\t",
    "Ç7",
    "\U0001f600",
    "\uff5e",
    *BLANKS,
]
PRODUCT_IDS = [
    *(f"P{number}" for number in range(14)),
    "p1",
    " P1",
    'P,"2"',
    "\u00a0",
    *BLANKS,
]
ORDER_NUMBERS = [
    *(f"SO-{number}" for number in range(50)),
    "SO-1 ",
    "\U0001f600",
    "\uff5e",
    *BLANKS,
]
NAMES = [
    *["o'dal-MEK", " ana  ruiz ", "Ana Ruis", "ana ruiz", "ÉLODIE ØST"],
    *["4U\tltd", 'a\\b,"c"\r\nd', "x" * 210, *BLANKS],
]
EMAILS = [
    *(f"user{number}@example.com" for number in range(150)),
    *[
        " USER1@Example.com ",
        "a@example.c|m",
        "a@example.com\n",
        "É@example.com",
        "nobody",
        *BLANKS,
    ]
    * 8,
    *["\N{KELVIN SIGN}@example.com"] * 20,
]
PHONES = [
    *(f"555-010-{number:04}" for number in range(150)),
    *[
        "(555) 010 0001",
        "+1 555 010 0001",
        "٥٥٥٠١٠٠٠٠١",
        "555-010-0002 extension 12345",
        *BLANKS,
    ]
    * 20,
]
STREETS = ["1 Elm St", " 1 Elm St. ", '2, "Oak" Rd\nBack', *BLANKS]
CITIES = ["Norby", "Norby", " NORBY", "Århus", *BLANKS]
POSTAL_CODES = [
    "12345",
    "12345",
    " 12345-6789",
    "12345\n",
    "K1A 0B1",
    "k1a0b1",
    "SW1A 1AA",
    "\U0001f600" * 5,
    *BLANKS,
]
COUNTRIES = ["US", " US", "us", "CA", "UK", "GB", *BLANKS]
CUSTOMER_TYPES = ["retail", " B2B ", "Corp", "GOVT", "\tB2C", "other", *BLANKS]
CATEGORIES = [
    "elec",
    " Home ",
    "Food & Beverage",
    "SPORTS & OUTDOORS",
    "outdoor",
    "fashion",
    "Élec",
    *BLANKS,
]
STATUSES = [
    *["done", "Shipped", "NEW", "in progress"] * 3,
    *[
        " cancel ",
        "REFUNDED",
        "Error",
        "CANCELED",
        "complete",
        "DRAFT",
        "draft",
        "DELETED",
        "\tFAILED",
        *BLANKS,
    ],
]
PAYMENTS = ["visa", " Wire ", "CREDIT_CARD", "cash", "CHECK", "paypal", *BLANKS]
FLAGS = ["Y", "Y", "N", "N", "y", " Y", *BLANKS]
PRICES = [
    *["19.99", "0.05", "200.00", "219.99", "7.25"] * 3,
    *["0.01", "0", "-3.35", "9999999999.99", "-9999999999.99", None],
]
QUANTITIES = [*[1, 2, 3] * 4, 0, -1, 10_000, 10_001, 500_000_000, 9_999_999_999, None]
DISCOUNTS = [0, 0, 10, "12.50", 50, 100, "100.01", "-5", "999.99", "-999.99", None]
DAYS = [
    *[
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2024-10-02",
        "2024-10-03",
        "2024-12-31",
        "2025-01-01",
    ],
    *[
        "2025-01-29",
        "2025-01-30",
        "2025-01-31",
        "2025-02-01",
        "2025-02-14",
        "2025-03-01",
        "2025-03-02",
    ],
    *["2019-12-31", "2020-01-01", "2030-12-31", "2031-01-01", None],
]
TIMESTAMPS = [
    day and f"{day} {time_of_day}"
    for day in DAYS
    for time_of_day in ("00:00:00", "23:59:59.999999")
]
# One batch spans a year boundary, one starts in a DST gap, and one is out of order relative to its batch id.
BATCH_STARTS = [
    *[
        "2023-12-31 02:00",
        "2024-03-10 02:30",
        "2024-06-30 23:59",
        "2024-10-02 02:00",
        "2024-10-02 14:00",
    ],
    *["2024-12-31 23:59", "2025-01-30 01:59", "2024-11-03 01:30", "2025-02-28 14:00"],
]
JOBS = ["load", "load", "Load", "merge", "\U0001f600" * 101, *BLANKS]


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[dict]]:
    """Generate all input tables from small pools of edge-case values to cover key collisions and exact boundaries."""
    rng = random.Random(seed)

    def generate_rows(count: int, **pools: Sequence) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def generate_extract_rows(table: Table, count: int, *pools: Sequence) -> list[dict]:
        return add_duplicates(
            generate_rows(count, **dict(zip(table.columns, pools, strict=True)))
        )

    def generate_staged_rows(table: Table, count: int, *pools: Sequence) -> list[dict]:
        data_columns = [
            name
            for name in table.columns[1:]
            if name not in ("load_timestamp", "batch_id")
        ]
        rows = generate_rows(count, **dict(zip(data_columns, pools, strict=True)))
        counters = {}
        for row in rows:
            batch_id = row["batch_id"] = rng.randrange(len(BATCH_STARTS))
            row["load_timestamp"] = datetime.fromisoformat(
                BATCH_STARTS[batch_id]
            ) + timedelta(minutes=rng.randrange(3))
            key_prefix = tuple(row[name] for name in table.key[:-1])
            row[table.columns[0]] = counters[key_prefix] = (
                counters.get(key_prefix, 0) + 1
            )
        return add_duplicates(rows)

    def generate_log_rows(table: Table, count: int, **pools: Sequence) -> list[dict]:
        return [
            {table.key[0]: 2 * index + 1, **row}
            for index, row in enumerate(generate_rows(count, **pools))
        ]

    contact_pools = (NAMES, EMAILS, PHONES, STREETS, CITIES, COUNTRIES, POSTAL_CODES)
    product_pools = (NAMES, CATEGORIES, CATEGORIES, PRICES, PRICES, PRODUCT_IDS, FLAGS)
    order_line_pools = (
        DAYS,
        QUANTITIES,
        PRICES,
        PRICES,
        DISCOUNTS,
        PRICES,
        STATUSES,
        PAYMENTS,
    )
    header_ids = [*range(90), -1, 2**63 - 1, None]
    systems = ["CRM_SALESFORCE", "ERP_SAP"]
    time_grid = [
        datetime(2025, 2, 27, 20) + timedelta(minutes=15 * i) for i in range(48)
    ]
    timestamps = [
        *time_grid,
        *(ts + timedelta(microseconds=1) for ts in time_grid[::4]),
        datetime(2024, 3, 10, 2, 30),
    ]
    return {
        tables.CRM_ACCOUNTS: generate_extract_rows(
            tables.CRM_ACCOUNTS,
            160,
            CUSTOMER_IDS,
            *contact_pools,
            COUNTRIES,
            CUSTOMER_TYPES,
            [1, 1, 1, 0, 2, None],
            DAYS,
        ),
        tables.ERP_CUSTOMERS: generate_extract_rows(
            tables.ERP_CUSTOMERS,
            100,
            CUSTOMER_IDS[3:],
            *contact_pools,
            ["0001", "0002", "0003", "3", None],
            ["X", *BLANKS],
        ),
        tables.PRODUCT_MASTER: generate_extract_rows(
            tables.PRODUCT_MASTER,
            50,
            PRODUCT_IDS[1:],
            PRODUCT_IDS,
            *product_pools,
            FLAGS,
        ),
        tables.ORDER_HEADERS: generate_extract_rows(
            tables.ORDER_HEADERS,
            150,
            header_ids,
            ORDER_NUMBERS,
            CUSTOMER_IDS,
            TIMESTAMPS,
            DISCOUNTS,
            STATUSES,
            PAYMENTS,
        ),
        tables.ORDER_ITEMS: generate_extract_rows(
            tables.ORDER_ITEMS, 300, header_ids[5:], PRODUCT_IDS, QUANTITIES, PRICES
        ),
        tables.STG_CUSTOMERS: generate_staged_rows(
            tables.STG_CUSTOMERS,
            150,
            *contact_pools,
            COUNTRIES,
            CUSTOMER_TYPES,
            systems,
            CUSTOMER_IDS[5:],
            FLAGS,
        ),
        tables.STG_PRODUCTS: generate_staged_rows(
            tables.STG_PRODUCTS,
            90,
            PRODUCT_IDS[3:],
            *product_pools,
            ["MASTER", ""],
            PRODUCT_IDS,
        ),
        tables.STG_ORDERS: generate_staged_rows(
            tables.STG_ORDERS,
            1200,
            ORDER_NUMBERS,
            CUSTOMER_IDS,
            PRODUCT_IDS,
            *order_line_pools,
            ["OLTP", ""],
            ORDER_NUMBERS,
        ),
        tables.ERROR_LOG: generate_log_rows(
            tables.ERROR_LOG,
            400,
            procedure_name=JOBS,
            error_code=["E1", "E" * 21, None, ""],
            error_message=[
                " row 12 of 7\nat 3",
                "row 5 of 88 ",
                "\nrow 1",
                "row ٣\r\n",
                "m" * 1001,
                *BLANKS,
            ],
            error_context=["batch 1", "c" * 500, "c" * 501, *BLANKS],
            record_count=[0, 5, -1, 2**63 - 1, None],
            error_timestamp=[
                *timestamps,
                datetime(2025, 3, 2),
                datetime(1969, 12, 31, 23, 45),
            ],
            status=["PENDING", "PENDING", "pending", "RESOLVED", "ACTIVE", *BLANKS],
            notes=["seen", *BLANKS],
        ),
        tables.AUDIT_LOG: generate_log_rows(
            tables.AUDIT_LOG,
            120,
            procedure_name=JOBS,
            records_affected=[0, 7, 2**63 - 1, None],
            execution_start=[*timestamps, None],
            execution_end=[*timestamps, None],
            duration_seconds=[1, None],
            status=["SUCCESS", "SUCCESS", "success", "PARTIAL", "FAILURE", None],
        ),
        tables.QUALITY_METRICS: generate_log_rows(
            tables.QUALITY_METRICS,
            40,
            check_date=DAYS[:-1],
            table_name=["A", "a", "B", "C", *BLANKS],
            check_name=["X", None],
            pass_percentage=DISCOUNTS,
            status=["FAIL", "FAIL", "FAIL", "fail", "PASS", None],
        ),
        tables.RUN_STATISTICS: generate_log_rows(
            tables.RUN_STATISTICS,
            40,
            run_date=DAYS[:-1],
            run_time=[*time_grid[::3], timestamps[-1]],
            run_type=["FULL", "INCREMENTAL", "BACKFILL", "STAGING", "full", None],
            total_errors=[3, None],
            run_status=["RUNNING", "RUNNING", "running", "SUCCESS", None],
        ),
    }


def _make_staged_row(
    table: Table, batch_id: int, number: int, values: Mapping[str, object]
) -> dict:
    loaded_at = datetime(2025, 2, 1) + timedelta(days=batch_id)
    return {
        table.columns[0]: number,
        "batch_id": batch_id,
        "load_timestamp": loaded_at,
        "source_system": "TEST",
        **values,
    }


def make_customer(
    source_id: str | None, batch_id: int = 1, number: int = 1, **overrides: object
) -> dict:
    """Build a valid staged customer. Like the other staged rows, it is loaded ``batch_id`` days after 2025-02-01."""
    defaults = {
        "customer_name": "Ana Ruiz",
        "email": "ana@example.com",
        "phone": "555-010-0001",
        "city": "Norby",
    }
    return _make_staged_row(
        tables.STG_CUSTOMERS,
        batch_id,
        number,
        {"source_id": source_id, **defaults, **overrides},
    )


def make_product(
    product_id: str | None, batch_id: int = 1, number: int = 1, **overrides: object
) -> dict:
    """Build a valid staged product, by default with unit cost 4 and unit price 10."""
    defaults = {
        "product_name": "Lamp",
        "category": "home",
        "unit_cost": 4,
        "unit_price": 10,
    }
    return _make_staged_row(
        tables.STG_PRODUCTS,
        batch_id,
        number,
        {"product_id": product_id, **defaults, **overrides},
    )


def make_order_line(
    order_id: str | None, batch_id: int = 1, number: int = 1, **overrides: object
) -> dict:
    """Build a valid staged order line. By default, customer C1 buys one unit of P1 for 10."""
    defaults = {
        "customer_id": "C1",
        "product_id": "P1",
        "order_date": "2025-02-01",
        "status": "DONE",
    }
    amounts = {
        "order_quantity": 1,
        "unit_price": 10,
        "total_amount": 10,
        "discount_percent": 0,
        "tax_amount": 0,
    }
    return _make_staged_row(
        tables.STG_ORDERS,
        batch_id,
        number,
        {"order_id": order_id, **defaults, **amounts, **overrides},
    )
