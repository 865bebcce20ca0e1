"""Jobs over a folder of source tables made up for the tests, with results worked out by hand.

The shop holds a repeated customer, repeated and self-referring links, an order shipped to two
addresses, guests and unknown buyers, a repeated order line, and categories with wrong counts.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from tests.builders import T0, source

HALF = dt.timedelta(milliseconds=500)
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
LAST_OF_JANUARY = dt.datetime(2024, 1, 31, 23, 59, 59) + HALF  # rounds into February


def day(n):
    return dt.datetime(2024, 1, n, 8)


#: Columns and rows of each source table.
TABLES = {
    "customer_entity": (
        "entity_id group_id created_at updated_at",
        [(10, 1, T0 + HALF, T0), (20, 2, T0, T0), (20, 2, T0, T0), (30, 2, T0, T0), (40, 9, T0, None), (50, 1, T0, T0)],
    ),
    "customer_group": ("customer_group_id customer_group_code", [(1, " Retail "), (2, "Wholesale")]),
    "cminds_multiuseraccounts_subaccount": (
        "entity_id customer_id parent_customer_id",
        [(1, 20, 10), (2, 30, 20), (3, 30, 20), (4, 40, 40)],
    ),
    "sales_order": (
        "entity_id customer_id status total_qty_ordered subtotal discount_amount coupon_code grand_total shipping_address_id created_at",
        [
            (100, 10, "complete", D("2.5"), D("50.0050"), D("-2.3450"), " spring10", D("55"), 1, LAST_OF_JANUARY),
            (101, None, "complete", D("1"), D("10"), None, "SPRING10", D("10"), 3, day(5)),
            (102, 30, "complete", D("1"), D("20"), D("-1"), "Straße", D("-0.5"), 9, day(6)),
            (103, 20, "canceled", D("1"), None, None, "  ", D("9"), 9, day(7)),
            (104, 77, "complete", D("1"), D("5"), None, None, None, 9, day(8)),
        ],
    ),
    "sales_order_address": (
        "entity_id parent_id customer_address_id region city postcode address_type",
        [
            (1, 100, 6, "North", "Kin", "0200", "shipping"),
            (2, 100, 6, "South", "Kin", "2999", "billing"),
            (3, 101, 6, "North", "Kin", None, "Shipping"),
            (4, 100, 6, "South", "Kin", "2001", "shipping"),
        ],
    ),
    "sales_order_item": (
        "item_id order_id parent_item_id product_id qty_ordered base_cost",
        [
            (1, 100, None, 5, D("1"), None),
            (2, 100, 1, 7, D("1.5"), D("6.005")),
            (2, 100, 1, 7, D("1.5"), D("6.005")),
            (3, 101, None, 8, D("2.5"), D("0")),
            (4, 102, None, None, D("1"), None),
            (5, 100, 1, 9, D("1"), None),
        ],
    ),
    "catalog_product_entity": (
        "entity_id type_id sku has_options required_options",
        [(5, "configurable", "A", 1, 1), (7, "simple", "A-1", 0, 0), (9, "simple", None, 0, 0)],
    ),
    "catalog_product_entity_varchar": (
        "value_id attribute_id store_id entity_id value",
        [(1, 70, 0, 5, " Lamp"), (2, 70, 1, 5, "Lampe")],
    ),
    "catalog_product_entity_decimal": (
        "value_id attribute_id store_id entity_id value",
        [(1, 74, 0, 7, D("2.345")), (2, 74, 1, 7, D("-2.345")), (3, 78, 0, 7, None)],
    ),
    "catalog_product_super_link": ("link_id product_id parent_id", [(1, 7, 5), (2, 9, 5)]),
    "catalog_category_entity": (
        "entity_id parent_id path position level children_count",
        [(1, 0, "1", 0, 0, 4), (2, 1, "1/2", 1, 1, 3), (3, 2, "1/2/3", 1, 2, 5), (4, 3, "1/2/3/4", 1, 3, 0), (6, 2, "1/2/6", 2, 2, None)],
    ),
    "catalog_category_product": (
        "entity_id category_id product_id position",
        [(1, 3, 7, 0), (2, 4, 7, 1), (3, 4, 9, None), (4, 4, 9, 2), (5, 2, 5, 0)],
    ),
}

#: Columns with personal data that a shop's tables hold and no job may pass on.
PERSONAL = {"customer_entity": "email", "sales_order": "customer_email", "sales_order_address": "street"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("shop"))
    for table, (names, values) in TABLES.items():
        df = source(spark, table, [dict(zip(names.split(), v)) for v in values])
        if table in PERSONAL:
            df = df.withColumn(PERSONAL[table], F.lit("private"))
        df.coalesce(1).write.parquet(f"{path}/{table}.parquet")
    return path


ORDERS = [
    (100, 10, None, "complete", 3, D("50.01"), None, None, D("-2.35"), " spring10", "55.0000", 1, dt.datetime(2024, 2, 1), None),
    (101, None, None, "complete", 1, D("10.00"), None, None, None, "SPRING10", "10.0000", 3, day(5), None),
    (102, 30, None, "complete", 1, D("20.00"), None, None, D("-1.00"), "Straße", "-0.5000", 9, day(6), None),
    (103, 20, None, "canceled", 1, None, None, None, None, "  ", "9.0000", 9, day(7), None),
    (104, 77, None, "complete", 1, D("5.00"), None, None, None, None, None, 9, day(8), None),
]

SECOND = dt.timedelta(seconds=1)

RESULTS = {
    "extract_customer": [(10, 1, T0 + SECOND, T0), (20, 2, T0, T0), (20, 2, T0, T0), (30, 2, T0, T0), (40, 9, T0, None), (50, 1, T0, T0)],
    "extract_customer_group": [(1, " Retail "), (2, "Wholesale")],
    "extract_subaccount": [(1, 20, 10), (2, 30, 20), (3, 30, 20), (4, 40, 40)],
    "extract_order": ORDERS,
    "typed_snapshot": ORDERS,
    "extract_order_address": [
        (1, 100, 6, "North", None, "Kin", "0200", None, "shipping"),
        (2, 100, 6, "South", None, "Kin", "2999", None, "billing"),
        (3, 101, 6, "North", None, "Kin", None, None, "Shipping"),
        (4, 100, 6, "South", None, "Kin", "2001", None, "shipping"),
    ],
    "extract_order_item": [
        (1, 100, None, None, 5, None, None, None, 1, None, None),
        (2, 100, 1, None, 7, None, None, None, 2, D("6.01"), None),
        (2, 100, 1, None, 7, None, None, None, 2, D("6.01"), None),
        (3, 101, None, None, 8, None, None, None, 3, D("0.00"), None),
        (4, 102, None, None, None, None, None, None, 1, None, None),
        (5, 100, 1, None, 9, None, None, None, 1, None, None),
    ],
    "extract_product": [(5, "configurable", "A", 1, 1), (7, "simple", "A-1", 0, 0), (9, "simple", None, 0, 0)],
    "extract_product_varchar": [(1, 70, 0, 5, " Lamp"), (2, 70, 1, 5, "Lampe")],
    "extract_product_decimal": [(1, 74, 7, D("2.35")), (2, 74, 7, D("-2.35")), (3, 78, 7, None)],
    "extract_product_link": [(1, 7, 5), (2, 9, 5)],
    "extract_category": TABLES["catalog_category_entity"][1],
    "extract_category_product": TABLES["catalog_category_product"][1],
    "project_rename": [(7, 3, 0), (7, 4, 1), (9, 4, None), (9, 4, 2), (5, 2, 0)],
    "privacy_projection": TABLES["customer_entity"][1],
    # Customers 20 (a repeated row) and 30 (two links) are staged twice.
    "audit_row_count": [(7,)],
    "audit_missing_group": [(40, None, 9, "Subaccount", 40, T0, None)],
    "audit_account_types": [("Master", 1), ("Standalone", 1), ("Subaccount", 5)],
    "audit_missing_shipping": [
        (101, "complete", "10.0000", 1),
        *[(102, "complete", "-0.5000", 1)] * 2,
        *[(103, "canceled", "9.0000", 1)] * 2,
        (104, "complete", None, 1),
    ],
    "customer_account_ancestry": [(20, 10, 1), (30, 20, 1), (30, 10, 2)],
    "category_ancestry": [(2, 1, 1), (3, 2, 1), (3, 1, 2), (4, 3, 1), (4, 2, 2), (4, 1, 3), (6, 2, 1), (6, 1, 2)],
    "master_account_rollup": [(10, 3, 3, D("70.01")), (20, 2, 2, D("20.00")), (40, 1, 0, None)],
    "monthly_orders_by_account_type": [
        (FEB, "Master", 1, 0, D("50.01")),
        (JAN, None, 2, 1, D("15.00")),
        (JAN, "Subaccount", 2, 2, D("20.00")),
    ],
    "orders_by_shipping_region": [("North", 2, 1, 1), ("South", 1, 1, 0), (None, 3, 3, 0)],
    "product_variant_rollup": [(5, 3, 2, 5)],
    "category_product_counts": [(1, 0, 3), (2, 1, 3), (3, 1, 2), (4, 2, 2), (6, 0, 0)],
    "category_rollup_lines": [(3, 3, 5), (6, 0, 0)],
    "stale_children_counts": [(3, 5, 1), (6, None, 0)],
    "coupon_usage": [("SPRING10", 2, D("-2.35")), ("STRASSE", 1, D("-1.00"))],
    "customer_order_history": [(10, 1, *[dt.datetime(2024, 2, 1)] * 2), (20, 1, day(7), day(7)), (30, 1, day(6), day(6)), (77, 1, day(8), day(8))],
    "cost_coverage_by_product": [(5, 1, 0, 0.0), (7, 2, 2, 1.0), (8, 1, 1, 1.0), (9, 1, 0, 0.0)],
    "financials_check_summary": [("complete", "Valid", 2), ("complete", "Invalid", 2), ("canceled", "Invalid", 1)],
    # Every staged row of an order meets every row of its buyer.
    "fanout_report": [
        *[(table, customer, 2) for table in ("stg_customers", "dim_customers") for customer in (20, 30)],
        *[("stg_orders", order, 2) for order in (100, 102, 103)],
        *[("fact_orders", 100, 2), ("fact_orders", 102, 4), ("fact_orders", 103, 4)],
        *[("fact_order_items", item, n) for item, n in ((1, 2), (2, 4), (4, 2), (5, 2))],
    ],
    "star_integrity_check": [
        ("fact_orders", "customer_key", 2, 0),
        ("fact_order_items", "product_key", 3, 0),
        ("bridge_product_category", "product_key", 0, 0),
        ("bridge_product_category", "category_key", 0, 0),
        ("dim_customers", "parent_customer_key", 2, 0),
        ("dim_products", "parent_product_key", 1, 0),
        ("dim_categories", "parent_category_key", 1, 0),
    ],
}


@pytest.mark.parametrize("job", RESULTS)
def test_result(spark, folder, job):
    found = getattr(jobs, job)(spark, folder)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(RESULTS[job], key=repr)


def test_snapshot_columns_carry_their_comments(spark, folder):
    fields = {f.name: f.metadata.get("comment") for f in jobs.typed_snapshot(spark, folder).schema}
    assert fields["customer_id"] == "Buyer; NULL for guest orders"
    assert all(fields.values())
