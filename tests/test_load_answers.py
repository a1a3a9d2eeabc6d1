"""Test loads, streaming and matching against hand-computed results. All people and products are fictional."""

from __future__ import annotations

from datetime import date

import pytest
from tallyhouse.learning import queries as learning
from tallyhouse.matching import queries as matching
from tallyhouse.tables import (
    CRM_ACCOUNTS,
    ERP_CUSTOMERS,
    ERROR_LOG,
    ORDER_HEADERS,
    ORDER_ITEMS,
    PRODUCT_MASTER,
    RUN_STATISTICS,
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
)
from tests.made_up import make_customer, make_order_line, make_product
from tests.support import rows_of, write_folder

NOV_29 = date(2024, 11, 29)
NOV_30 = date(2024, 11, 30)
DEC_1 = date(2024, 12, 1)
FEB_1 = date(2025, 2, 1)
OPEN_END_DATE = date(9999, 12, 31)
DECEMBER = {"load_timestamp": "2024-12-01"}

# Batch 1 is loaded on 1 December and batch 2 on 3 February. In batch 2, C1's city changes, C2's email becomes null,
# P1's cost rises from 4 to 6, order B's quantity doubles and order C is cancelled. Order E has an unknown customer.
TWO_BATCHES = {
    STG_CUSTOMERS: [
        make_customer("C1", 1, 1, **DECEMBER),
        make_customer("C2", 1, 2, phone="555-010-0002", **DECEMBER),
        make_customer("C1", 2, 1, customer_name="Ana Berg", city="Ostby"),
        make_customer("C2", 2, 2, email=None, phone="555-010-0002"),
        make_customer(
            "C3",
            2,
            3,
            email="bo@example.com",
            phone="(555) 010 0002",
            address="1 Elm St",
        ),
        make_customer("C4", 2, 4, customer_name=" ", email="none", phone="0002"),
    ],
    STG_PRODUCTS: [
        make_product("P1", 1, 1, **DECEMBER),
        make_product("P2", 1, 2, unit_cost=1, **DECEMBER),
        make_product("P1", 2, 1, unit_cost=6, product_name="Lantern"),
        make_product("P2", 2, 2, unit_cost=1, category="food"),
        make_product("P3", 2, 3, category="elec"),
    ],
    STG_ORDERS: [
        make_order_line("B", 1, 1, order_date=NOV_30, **DECEMBER),
        *[
            make_order_line(
                "C",
                1,
                2,
                order_date=NOV_29,
                customer_id="C2",
                product_id="P2",
                **DECEMBER,
            )
        ]
        * 2,
        make_order_line(
            "B", 2, 1, order_date=NOV_30, order_quantity=2, total_amount=20
        ),
        make_order_line(
            "C",
            2,
            2,
            order_date=NOV_29,
            customer_id="C2",
            product_id="P2",
            status="cancel",
            order_quantity=0,
        ),
        *[
            make_order_line(
                "A",
                2,
                3,
                order_quantity=3,
                discount_percent=10,
                total_amount=27,
                tax_amount="2.40",
            )
        ]
        * 2,
        make_order_line("D", 2, 4, customer_id="C2", product_id="P2"),
        make_order_line("E", 2, 5, customer_id="C9"),
    ],
}


def make_crm_account(account_id, name, **overrides):
    defaults = {
        "city": "Norby",
        "postal_code": "12345",
        "is_active": 1,
        "created_date": "2025-01-30",
    }
    return {"account_id": account_id, "name": name, **defaults, **overrides}


def make_erp_customer(kunnr, name, **overrides):
    return {
        "kunnr": kunnr,
        "kunnm": name,
        "ort01": " NORBY",
        "pstlz": "12345",
        **overrides,
    }


def make_order_header(order_id, **overrides):
    defaults = {
        "order_number": f"SO-{order_id}",
        "cust_id": "A1",
        "order_date": "2025-01-30",
        "order_status": "new",
    }
    return {"order_id": order_id, **defaults, **overrides}


# The extraction window starts on 30 January. Order 2 predates it, 3 is a draft, 4 has no lines and 5 has no header.
# One line of order 1 overflows. The gaps between errors are exactly 30 minutes, then 30 minutes and 1 second.
SOURCES = {
    CRM_ACCOUNTS: [
        make_crm_account(
            "A1", " Ana Ruiz ", email="ANA@example.com", customer_segment="b2b"
        ),
        make_crm_account("A2", "Ana Ruis", created_date="2025-01-29"),
        make_crm_account("A3", "Bo Lund", is_active=2),
    ],
    ERP_CUSTOMERS: [
        make_erp_customer("01", "ana ruis", ktokd="0003", loevm=" "),
        make_erp_customer("02", "Bo Lundin", ktokd="0002", loevm="X"),
        make_erp_customer("03", "Bo Lundell"),
        make_erp_customer("04", "Bo Lund", ktokd="0001", pstlz="54321"),
    ],
    PRODUCT_MASTER: [
        {
            "product_code": "P1",
            "standard_cost": 4,
            "list_price": 10,
            "active_flag": "Y",
            "discontinued_flag": "Y",
        },
        {"product_code": "P2", "active_flag": "N", "discontinued_flag": "N"},
        {"product_code": "P3", "active_flag": "y"},
    ],
    ORDER_HEADERS: [
        make_order_header(1, discount_pct=50),
        make_order_header(2, order_date="2025-01-29 23:59:59"),
        make_order_header(3, order_status="DRAFT"),
        *[make_order_header(4)] * 2,
        make_order_header(4, order_status="done"),
    ],
    ORDER_ITEMS: [
        dict(zip(ORDER_ITEMS.columns, item))
        for item in [
            (1, "P1", 3, "3.35"),
            (1, "P2", 9_999_999_999, 9),
            *((order_id, "P1", 1, 10) for order_id in (2, 3, 5)),
        ]
    ],
    ERROR_LOG: [
        {
            "error_id": i,
            "procedure_name": "job",
            "error_timestamp": f"2025-02-01 {error_time}",
            "status": status,
        }
        for i, (error_time, status) in enumerate(
            [("02:00", "PENDING"), ("02:30", "RESOLVED"), ("03:00:01", "PENDING")]
        )
    ],
}

# All of the above, plus an unchanged order F, a source order 6 that is missing from staging, and a recent run.
ALL_INPUTS = {
    **TWO_BATCHES,
    **SOURCES,
    STG_ORDERS: [
        *TWO_BATCHES[STG_ORDERS],
        make_order_line("F", 1, 3, order_date=NOV_30, **DECEMBER),
    ],
    ORDER_HEADERS: [*SOURCES[ORDER_HEADERS], make_order_header(6, order_date=NOV_30)],
    ORDER_ITEMS: [
        *SOURCES[ORDER_ITEMS],
        {"order_id": 6, "sku": "P1", "quantity": 2, "unit_price": 7},
    ],
    RUN_STATISTICS: [
        {
            "run_id": 1,
            "run_date": "2025-03-01",
            "run_time": "2025-03-01 01:00",
            "run_type": "FULL",
        }
    ],
}


def test_predicts_category_from_name_despite_incorrect_label(spark, tmp_path):
    products = [
        make_product("P1", 1, 1, product_name="Oak table", load_timestamp="2024-01-01"),
        make_product(
            "P2",
            1,
            2,
            product_name="Green tea",
            category="food",
            load_timestamp="2024-01-01",
        ),
        make_product("P3", 2, 1, product_name="Pine table", category=None),
        make_product("P4", 2, 2, product_name="Black tea", category="elec"),
    ]
    predictions_df = learning.predict_product_category(
        spark, write_folder(tmp_path, {STG_PRODUCTS: products})
    )
    assert rows_of(predictions_df.drop("confidence")) == [
        ("P3", "UNLABELLED", None, "FURNITURE"),
        ("P4", "HELD_OUT", "ELECTRONICS", "FOOD & BEVERAGE"),
    ]
