"""Small source tables built row by row for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shopstar.contracts import ALL_TABLES
from shopstar.plans.extract import conform

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def source(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A source table with its declared source schema; missing values are NULL."""
    schema = ALL_TABLES[table].source_schema()
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """The raw copy of a source table built from ``rows``."""
    return conform(source(spark, table, rows), ALL_TABLES[table])


def money(v: str | None) -> Decimal | None:
    return None if v is None else Decimal(v)


def shop(spark: SparkSession, fan_out: bool = False) -> dict[str, DataFrame]:
    """Raw tables of a tiny shop with guests, invalid totals, missing addresses and a deleted product."""
    customers = [
        {"entity_id": i, "group_id": g, "created_at": T0, "updated_at": T0}
        for i, g in [(10, 1), (20, 2), (30, 2), (40, 9), (50, 1)]
    ]
    groups = [{"customer_group_id": 1, "customer_group_code": " Retail "}, {"customer_group_id": 2, "customer_group_code": "Wholesale"}]
    links = [{"entity_id": 1, "customer_id": 20, "parent_customer_id": 10}, {"entity_id": 2, "customer_id": 30, "parent_customer_id": 20}]
    orders = [
        (100, 10, "50.00", "55.0000"),
        (101, None, "0.00", "0.0000"),
        (102, 30, "20.00", "-0.5000"),
        (103, 40, None, "9.0000"),
        (104, 20, "5.00", None),
        (105, 50, "-1.00", "4.0000"),
    ]
    order_rows = [
        {
            "entity_id": o,
            "customer_id": c,
            "status": "complete",
            "total_qty_ordered": Decimal("1"),
            "subtotal": money(s),
            "grand_total": money(g),
            "shipping_address_id": o * 2,
            "created_at": T0,
            "updated_at": T0,
        }
        for o, c, s, g in orders
    ]
    addresses = [
        (1, 100, "shipping", "2000"),
        (2, 100, "billing", "2999"),
        (3, 101, "Shipping", "3000"),
        (4, 102, "billing", "4000"),
        (5, 103, "shipping", None),
        (6, 104, "shipping", "0800"),
        (7, 105, "shipping", "6000"),
    ]
    address_rows = [
        {"entity_id": e, "parent_id": p, "customer_address_id": 1, "address_type": t, "postcode": pc, "region": "R"}
        for e, p, t, pc in addresses
    ]
    products = [{"entity_id": p, "type_id": "simple", "sku": f"S{p}", "has_options": 0, "required_options": 0} for p in (5, 7, 9)]
    varchar = [
        {"value_id": 1, "attribute_id": 70, "store_id": 0, "entity_id": 5, "value": "Lamp"},
        {"value_id": 2, "attribute_id": 70, "store_id": 0, "entity_id": 7, "value": "Lamp M"},
        {"value_id": 3, "attribute_id": 70, "store_id": 1, "entity_id": 7, "value": "Zz"},
        {"value_id": 4, "attribute_id": 70, "store_id": 1, "entity_id": 9, "value": "Local"},
    ]
    decimals = [
        (1, 74, 7, "10"),
        (2, 74, 7, "12"),
        (3, 78, 7, "6.005"),
        (4, 79, 7, "0.5"),
        (5, 189, 7, "2"),
    ]
    decimal_rows = [
        {"value_id": v, "attribute_id": a, "store_id": 0, "entity_id": e, "value": Decimal(x)} for v, a, e, x in decimals
    ]
    product_links = [{"link_id": 1, "product_id": 7, "parent_id": 5}]
    categories = [
        {"entity_id": 1, "parent_id": 0, "path": "1", "position": 1, "level": 0, "children_count": 2},
        {"entity_id": 4, "parent_id": 1, "path": "1/4", "position": 1, "level": 1, "children_count": 1},
        {"entity_id": 6, "parent_id": 4, "path": "1/4/6", "position": 1, "level": 2, "children_count": 0},
    ]
    memberships = [
        {"entity_id": 1, "category_id": 4, "product_id": 7, "position": 0},
        {"entity_id": 2, "category_id": 6, "product_id": 7, "position": 1},
        {"entity_id": 3, "category_id": 6, "product_id": 9, "position": None},
    ]
    lines = [
        {"item_id": 1, "order_id": 100, "product_id": 5, "qty_ordered": Decimal("1"), "base_cost": None},
        {"item_id": 2, "order_id": 100, "parent_item_id": 1, "product_id": 7, "qty_ordered": Decimal("1"), "base_cost": Decimal("6.01")},
        {"item_id": 3, "order_id": 101, "product_id": 8, "qty_ordered": Decimal("2.5"), "base_cost": Decimal("0")},
        {"item_id": 4, "order_id": 102, "product_id": None, "qty_ordered": Decimal("1"), "base_cost": None},
    ]
    if fan_out:
        links.append({"entity_id": 3, "customer_id": 20, "parent_customer_id": 50})
        product_links.append({"link_id": 2, "product_id": 7, "parent_id": 9})
        address_rows.append({"entity_id": 8, "parent_id": 100, "customer_address_id": 1, "address_type": "shipping", "postcode": "2001"})
    return {
        "customer_entity": raw(spark, "customer_entity", customers),
        "customer_group": raw(spark, "customer_group", groups),
        "cminds_multiuseraccounts_subaccount": raw(spark, "cminds_multiuseraccounts_subaccount", links),
        "sales_order": raw(spark, "sales_order", order_rows),
        "sales_order_address": raw(spark, "sales_order_address", address_rows),
        "sales_order_item": raw(spark, "sales_order_item", lines),
        "catalog_product_entity": raw(spark, "catalog_product_entity", products),
        "catalog_product_entity_varchar": raw(spark, "catalog_product_entity_varchar", varchar),
        "catalog_product_entity_decimal": raw(spark, "catalog_product_entity_decimal", decimal_rows),
        "catalog_product_super_link": raw(spark, "catalog_product_super_link", product_links),
        "catalog_category_entity": raw(spark, "catalog_category_entity", categories),
        "catalog_category_product": raw(spark, "catalog_category_product", memberships),
    }
