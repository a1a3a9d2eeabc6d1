"""Test report queries against hand-computed results on small datasets. All people and products are fictional."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.monitoring import queries as monitoring
from tallyhouse.quality import queries as quality
from tallyhouse.reporting import queries as reporting
from tallyhouse.tables import (
    AUDIT_LOG,
    CRM_ACCOUNTS,
    ERP_CUSTOMERS,
    ERROR_LOG,
    ORDER_HEADERS,
    ORDER_ITEMS,
    PRODUCT_MASTER,
    QUALITY_METRICS,
    RUN_STATISTICS,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
)
from tests.made_up import make_customer, make_order_line, make_product
from tests.support import InMemoryTables, rows_of, write_folder

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)


@pytest.fixture
def answer(spark):
    """Provide a helper that runs a query on staging rows and extra tables and returns the selected columns."""

    def run_query(
        query, columns, customers=(), products=(), lines=(), extra_tables=None
    ):
        tables = {
            STG_CUSTOMERS: customers,
            STG_PRODUCTS: products,
            STG_ORDERS: lines,
            **(extra_tables or {}),
        }
        return rows_of(query(spark, InMemoryTables(spark, tables)), *columns.split())

    return run_query


@pytest.fixture
def shop():
    """On 6 February, C1 changes from retail to wholesale and P1's cost rises from 4 to 6. Order D is cancelled."""
    return {
        "customers": [
            make_customer("C1", 1, 1, customer_type="b2c"),
            make_customer("C2", 1, 2, customer_type="govt"),
            make_customer("C1", 5, 1, customer_type="b2b"),
        ],
        "products": [
            make_product("P1"),
            make_product("P2", 1, 2, category="food", unit_cost=1),
            make_product("P1", 5, unit_cost=6),
        ],
        "lines": [
            make_order_line("A", 1, 1, order_date="2025-01-31"),
            make_order_line(
                "B", 2, 1, order_date="2025-02-03", order_quantity=2, total_amount=20
            ),
            make_order_line("B", 2, 2, order_date="2025-02-03", product_id="P2"),
            make_order_line(
                "C", 6, 1, order_date="2025-02-07", order_quantity=3, total_amount=30
            ),
            make_order_line(
                "D", 6, 2, order_date="2025-02-07", customer_id="C2", status="new"
            ),
            make_order_line(
                "E", 6, 3, order_date="2025-01-05", customer_id="C2", product_id="P2"
            ),
            make_order_line(
                "D", 8, 1, order_date="2025-02-07", customer_id="C2", status="refunded"
            ),
        ],
    }


@pytest.mark.parametrize(
    ("query", "table", "column", "meanings"),
    [
        (
            quality.standardize_customer_types,
            STG_CUSTOMERS,
            "customer_type",
            {
                "RETAIL": "retail, b2c, consumer",
                "WHOLESALE": "wholesale, business, b2b",
                "ENTERPRISE": "enterprise, corp, corporate",
                "GOVERNMENT": "govt, government",
                "UNKNOWN": "gov, \tb2c, ",
            },
        ),
        (
            quality.standardize_categories,
            STG_PRODUCTS,
            "category",
            {
                "ELECTRONICS": "electronics, elec, phones, computers",
                "APPAREL": "apparel, clothing, clothes, fashion",
                "FURNITURE": "furniture, home",
                "FOOD & BEVERAGE": "food, beverage, food & beverage, groceries",
                "SPORTS & OUTDOORS": "sports, outdoor, outdoors",
                "OTHER": "sports & outdoors, ",
            },
        ),
        (
            quality.standardize_payment_methods,
            STG_ORDERS,
            "payment_method",
            {
                "CREDIT_CARD": "cc, credit, credit card, visa, mastercard, amex",
                "BANK_TRANSFER": "ach, bank, wire, bank transfer",
                "CASH": "cash",
                "CHECK": "check",
                "DIGITAL_WALLET": "paypal, digital",
                "OTHER": "credit_card, cheque, ",
            },
        ),
        (
            quality.standardize_order_statuses,
            STG_ORDERS,
            "status",
            {
                "PENDING": "pending, new, submitted, held",
                "PROCESSING": "processing, in progress",
                "SHIPPED": "shipped, in transit",
                "COMPLETED": "delivered, completed, done",
                "CANCELLED": "cancelled, cancel, refunded",
                "FAILED": "failed, error",
                "UNKNOWN": "canceled, complete, ",
            },
        ),
    ],
    ids=["customer types", "categories", "payment methods", "statuses"],
)
def test_aliases_map_to_standard_codes(spark, query, table, column, meanings):
    cases = [
        (alias, code)
        for code, aliases in meanings.items()
        for alias in aliases.split(",")
    ]
    result_df = query(
        spark,
        InMemoryTables(spark, {table: [{column: alias} for alias, _ in cases] * 2}),
    )
    assert [row[:3] for row in rows_of(result_df)] == sorted(
        (alias.strip(" ").upper(), code, 2) for alias, code in cases
    )


def test_schema_conformance_checks_max_column_lengths(answer):
    max_lengths = {
        CRM_ACCOUNTS: (100, 200, 200, 20, 500, 100, 50, 20, 100, 50),
        ERP_CUSTOMERS: (100, 200, 200, 20, 500, 100, 50, 20),
        PRODUCT_MASTER: (50, 100, 300, 100, 100, 50),
        ORDER_HEADERS: (50, 50, 50, 50),
        ORDER_ITEMS: (50,),
    }
    limits_by_table = {
        table: dict(zip(table.text_columns, lengths))
        for table, lengths in max_lengths.items()
    }
    tables = {
        table: [
            {name: "é" * (length + excess) for name, length in limits.items()}
            for excess in (0, 1)
        ]
        for table, limits in limits_by_table.items()
    }
    expected = sorted(
        (table.name, name, length, 1)
        for table, limits in limits_by_table.items()
        for name, length in limits.items()
    )
    assert (
        answer(
            quality.schema_conformance,
            "table_name column_name max_allowed too_long",
            extra_tables=tables,
        )
        == expected
    )


def test_customer_validation_and_quality_scores(answer):
    full_address = {
        "address": "1 Elm St",
        "state": "NB",
        "zip_code": "12345-6789",
        "country": "US",
    }
    customers = [
        make_customer("C1", 1, 1, **full_address),
        make_customer("C1", 1, 1, **full_address),
        make_customer(
            "C2", 1, 2, **full_address | {"email": "ana@example", "zip_code": "1234"}
        ),
        make_customer(None, 1, 3, phone="+1 555 010 0001", email=" "),
    ]
    contact_flags = answer(
        quality.validate_customer_contacts,
        "stg_customer_id email_valid phone_valid",
        customers,
    )
    assert contact_flags == [(1, "Y", "Y"), (2, "N", "Y"), (3, "N", "N")]
    zip_flags = answer(
        quality.validate_postal_codes, "stg_customer_id zip_valid", customers
    )
    assert zip_flags == [(1, "Y"), (2, "N"), (3, "N")]
    scores = answer(
        quality.score_customer_quality,
        "stg_customer_id null_count data_quality_score",
        customers,
    )
    assert scores == [(1, 0, 100), (2, 0, 85), (3, 5, 34)]
    summary = answer(
        quality.validate_staged_customers,
        "records_passed pass_percentage status",
        customers,
    )
    assert summary == [(3, 75, "FAIL")]
    assert answer(
        quality.summarize_staging, "valid_customers valid_percent warning", customers
    ) == [(3, 75, True)]


def test_order_range_and_amount_validation(answer):
    lines = [
        make_order_line(
            "A",
            1,
            1,
            order_date="2025-03-01",
            order_quantity=10_000,
            total_amount=100_000,
            tax_amount=8_000,
        ),
        make_order_line(
            "B",
            1,
            2,
            order_date="2025-03-02",
            discount_percent="100.01",
            tax_amount="0.80",
        ),
        make_order_line(
            "C", 1, 3, order_quantity=0, unit_price=0, total_amount=0, tax_amount=None
        ),
        make_order_line(
            "D",
            1,
            4,
            unit_price="0.05",
            discount_percent=50,
            total_amount="0.02",
            tax_amount="0.01",
        ),
    ]
    flags = answer(quality.validate_order_ranges, "", lines=lines)
    assert ["".join(row[2:]) for row in flags] == ["YYYYY", "NYYNN", "YNNYN", "YYYYY"]
    mismatches = answer(
        quality.verify_line_amounts,
        "order_id expected_total expected_tax mismatch",
        lines=lines,
    )
    assert mismatches == [
        ("B", 0, Decimal("0.80"), "TOTAL"),
        ("C", 0, 0, "TAX"),
        ("D", Decimal("0.03"), 0, "BOTH"),
    ]


def test_flags_duplicates_only_against_earlier_batches(answer):
    lines = [
        make_order_line("A", 1, 1),
        make_order_line("A", 1, 2),
        make_order_line("A", 2, 1, total_amount=9, tax_amount=1),
    ]
    lines += [
        make_order_line("A", 3, 1, tax_amount=1),
        *(make_order_line("B", batch, 9, order_date=None) for batch in (1, 2)),
    ]
    flags = answer(
        quality.flag_duplicate_orders,
        "order_id batch_id is_duplicate first_batch_id",
        lines=lines,
    )
    assert [row for row in flags if row[2:] != ("N", None)] == [
        ("A", 2, "Y", 1)
    ] and len(flags) == 6


def test_product_pricing_validation_and_change_capture(answer):
    products = [
        make_product("same"),
        make_product("dearer", 1, 2, unit_cost=10, unit_price="10.99"),
        make_product("gone", 1, 3),
    ]
    pricing_results = answer(
        quality.validate_product_pricing,
        "product_id markup_percent pricing_valid",
        products=products,
    )
    assert pricing_results == [
        ("dearer", Decimal("9.90"), "N"),
        ("gone", 150, "Y"),
        ("same", 150, "Y"),
    ]
    master_rows = [
        {"product_code": code, "standard_cost": 4, "list_price": 10}
        for code in ("same", "dearer", "new", " ")
    ]
    columns = "product_id change_type old_cost new_cost"
    tables = {PRODUCT_MASTER: master_rows}
    changes = answer(
        quality.capture_product_changes, columns, products=products, extra_tables=tables
    )
    assert changes == [
        ("dearer", "CHANGED", 10, 4),
        ("gone", "GONE", 4, None),
        ("new", "NEW", None, 4),
    ]


def test_source_profiling_key_violations_and_date_lookup(answer):
    headers = [
        *[(1, "A", "C1", "2030-12-31 23:59")] * 2,
        (2, "B", "", "2031-01-01"),
        (2, "C"),
    ]
    items = [(1, "b"), (1, "b"), (3, " a"), (3, " a"), (None, "  "), (1, None)]
    tables = {
        ORDER_HEADERS: [*headers, (None, "D")],
        ORDER_ITEMS: items,
        PRODUCT_MASTER: [("b",)],
    }
    profile = answer(quality.profile_source_columns, "", extra_tables=tables)
    assert ("ext_order_items", "sku", 6, 1, 1, 2, 3, 2, " a", 2) in profile
    violations = answer(
        quality.primary_key_violations,
        "key_value row_count violation",
        extra_tables=tables,
    )
    assert violations == [
        ("", 1, "MISSING"),
        ("1", 2, "REPEATED"),
        ("2", 2, "CONFLICT"),
    ]
    orphans = answer(quality.foreign_key_orphans, "", extra_tables=tables)
    assert orphans == [
        ("ITEM_ORDER", "3", 2),
        ("ITEM_PRODUCT", " a", 2),
        ("ORDER_CUSTOMER", "C1", 2),
    ]
    date_keys = answer(
        reporting.lookup_date_keys, "order_number date_sk", extra_tables=tables
    )
    assert date_keys == [
        ("A", 20301231),
        ("A", 20301231),
        ("B", -1),
        ("C", -1),
        ("D", -1),
    ]


def test_sales_reports(answer, shop):
    assert answer(analytics.fiscal_sales_rollup, "", **shop) == [
        ("ALL", "ALL", "ALL", 5, 4, 80, 42),
        ("FY2025Q2", "ALL", "ALL", 5, 4, 80, 42),
        ("FY2025Q2", "FOOD & BEVERAGE", "ALL", 2, 2, 20, 18),
        ("FY2025Q2", "FOOD & BEVERAGE", "GOVERNMENT", 1, 1, 10, 9),
        ("FY2025Q2", "FOOD & BEVERAGE", "WHOLESALE", 1, 1, 10, 9),
        ("FY2025Q2", "FURNITURE", "ALL", 3, 3, 60, 24),
        ("FY2025Q2", "FURNITURE", "WHOLESALE", 3, 3, 60, 24),
    ]
    margins = answer(
        analytics.point_in_time_margin,
        "product_id order_id cost_then profit_then profit_now",
        **shop,
    )
    assert margins[:3] == [
        ("P1", "A", None, 0, 4),
        ("P1", "B", 4, 12, 8),
        ("P1", "C", 6, 12, 12),
    ]
    ranking_lines = [
        make_order_line("A", 1, i, product_id=name, total_amount=1 + (name == "z"))
        for i, name in enumerate("zyx")
    ]
    ranks = answer(
        analytics.top_products_by_category,
        "category sales_rank product_id revenue_share",
        lines=ranking_lines,
    )
    assert ranks == [
        ("OTHER", 1, "z", 0.5),
        ("OTHER", 2, "x", 0.25),
        ("OTHER", 3, "y", 0.25),
    ]


def test_customer_reports(answer, shop):
    assert answer(analytics.customer_cohort_retention, "", **shop) == [
        (JAN, 0, 2, 2, 1, 20),
        (JAN, 1, 2, 1, 0.5, 60),
    ]
    assert answer(analytics.customer_type_migration, "", **shop) == [
        (None, "GOVERNMENT", 1, 1, 10),
        (None, "WHOLESALE", 1, 1, 10),
        ("RETAIL", "WHOLESALE", 1, 2, 30),
        ("WHOLESALE", "WHOLESALE", 1, 1, 30),
    ]
    versions = answer(
        reporting.scd2_customer_history,
        "customer_id customer_type effective_date end_date",
        **shop,
    )
    assert versions[0] == ("C1", "RETAIL", date(2025, 2, 2), date(2025, 2, 5))
    assert versions[1] == ("C1", "WHOLESALE", date(2025, 2, 6), date.max)


def test_revenue_restatements_and_status_transitions(answer):
    lines = [
        *(
            make_order_line("A", 1, 1, status="new"),
            make_order_line("A", 2, 1, status="held"),
            make_order_line("A", 5, 1, status="cancel"),
        ),
        *(
            make_order_line("B", 1, 2, status="new"),
            make_order_line("B", 2, 2, status="cancel"),
            make_order_line("B", 3, 1, order_date="2025-01-01"),
        ),
    ]
    assert answer(analytics.revenue_restatements, "", lines=lines) == [
        (JAN, 0, 10, 10, 1),
        (FEB, 20, 0, -20, 1),
    ]
    transitions = answer(analytics.order_status_transitions, "", lines=lines)
    assert transitions == [
        ("CANCELLED", "COMPLETED", 1, 1, 24),
        ("PENDING", "CANCELLED", 2, 2, 48),
    ]


def test_batch_counts_late_arrivals_and_volume_anomalies(answer):
    customers, lines = [make_customer("C1", 3)], [
        make_order_line("A"),
        make_order_line("A"),
        make_order_line("B", 3),
        make_order_line("C", 3, 2, customer_id="C9"),
    ]
    counts = answer(
        monitoring.batch_row_counts,
        "table_name batch_id row_count repeated_rows",
        customers,
        lines=lines,
    )
    assert counts == [
        ("STG_CUSTOMERS", 3, 1, 0),
        ("STG_ORDERS", 1, 2, 1),
        ("STG_ORDERS", 3, 2, 0),
    ]
    columns = "customer_id arrival days_late waiting_rows"
    late_customers = answer(
        monitoring.late_arriving_customers, columns, customers, lines=lines
    )
    assert late_customers == [("C1", "LATE", 2, 1), ("C9", "MISSING", None, 1)]

    volumes = [4] * 28 + [2, 1, 8, 9, 0, 4]
    lines = [
        make_order_line("A", day, i)
        for day, volume in enumerate(volumes)
        for i in range(volume)
    ]
    flags = [
        flag
        for _, flag in answer(
            monitoring.load_volume_anomalies, "load_day flag", lines=lines
        )
    ]
    assert flags == ["NO_BASELINE"] * 28 + [
        "NORMAL",
        "LOW",
        "NORMAL",
        "HIGH",
        "LOW",
        "NORMAL",
    ]


def test_error_and_data_quality_monitoring(answer):
    errors = [
        (
            1,
            "job",
            "E1",
            "row 12 of 7\nat 3",
            None,
            None,
            "2025-02-28 01:59",
            "PENDING",
        ),
        (2, "other", "E1", " row 5 of 88", None, None, "2025-02-28 02:00", "PENDING"),
        (3, "j" * 101, "", None, None, None, "2024-03-05 14:07:09.9", None),
    ]
    checks = zip("AAAAB", ("FAIL", "PASS", "FAIL", "FAIL", "WARNING"))
    metrics = [
        {"quality_id": i, "table_name": name, "status": status}
        for i, (name, status) in enumerate(checks)
    ]
    tables = {ERROR_LOG: errors, QUALITY_METRICS: metrics}
    columns = "signature errors procedures latest_error_id"
    signatures = answer(
        monitoring.summarize_error_signatures, columns, extra_tables=tables
    )
    assert signatures == [("", 1, 1, 3), ("row # of #", 2, 2, 2)]
    logged_errors = answer(
        monitoring.log_errors, "was_cut error_code status notes", extra_tables=tables
    )
    assert logged_errors[-1] == (
        True,
        None,
        "PENDING",
        "Auto-logged error - 05-MAR-2024 14:07:09",
    )
    latest_statuses = answer(
        monitoring.latest_quality_status,
        "table_name check_count failing_streak",
        extra_tables=tables,
    )
    assert latest_statuses == [("A", 4, 2), ("B", 1, 0)]
    assert answer(
        monitoring.health_check,
        "pending_errors quality_warnings healthy",
        extra_tables=tables,
    ) == [(1, 1, False)]


def test_stale_run_closure_and_audit_durations(spark, tmp_path):
    run_starts = [("02:00", "FULL"), ("02:30", "STAGING"), ("03:00", "INCREMENTAL")]
    steps = [
        ("02:00:00", "02:10:30.9", "SUCCESS"),
        ("02:20:00", "02:05:00", "PARTIAL"),
        ("02:59:00", "03:00:00", None),
    ]
    tables = {
        RUN_STATISTICS: [
            {
                "run_id": i,
                "run_time": f"2025-02-01 {start_time}",
                "run_type": run_type,
                "run_status": "RUNNING",
            }
            for i, (start_time, run_type) in enumerate(run_starts)
        ],
        ERROR_LOG: [
            {"error_id": i, "error_timestamp": f"2025-02-01 {start_time}"}
            for i, (start_time, _) in enumerate(run_starts)
        ],
        AUDIT_LOG: [
            dict(
                procedure_name="job",
                status=status,
                execution_start=f"{FEB} {start}",
                execution_end=f"{FEB} {end}",
            )
            for start, end, status in steps
        ],
    }
    folder = write_folder(tmp_path, tables)
    assert [
        row[3:] for row in rows_of(monitoring.close_run_records(spark, folder))
    ] == [
        ("FAILURE", 2, Decimal("10.52"), datetime(2025, 2, 2, 2), True),
        ("RUNNING", None, None, None, False),
        ("RUNNING", None, None, None, False),
    ]
    assert rows_of(monitoring.audit_durations(spark, folder)) == [
        ("job", FEB, 3, 1, 2, 0, 690, 630)
    ]
