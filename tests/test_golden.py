"""Hand-derived results on a tiny shop (rows built in tests/builders.py)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstar.plans import model, staging
from tests.builders import shop


@pytest.fixture(scope="module")
def built(spark):
    raw = shop(spark)
    staged = model.build_staging(spark, raw)
    return raw, staged, model.build_star(staged)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_customers(built):
    _, _, star = built
    got = rows(
        star["dim_customers"],
        "magento_customer_id",
        "customer_key",
        "customer_group_name",
        "account_type",
        "parent_customer_key",
    )
    assert got == [
        (10, 1, "Retail", "Master", None),
        (20, 2, "Wholesale", "Subaccount", 1),
        (30, 3, "Wholesale", "Subaccount", 2),
        (40, 4, None, "Standalone", None),
        (50, 5, "Retail", "Standalone", None),
    ]


def test_orders(built):
    _, staged, star = built
    got = rows(
        star["fact_orders"], "magento_order_id", "customer_key", "placed_by_account_type", "shipping_postcode", "financials_check"
    )
    assert got == [
        (100, 1, "Master", "2000", "Valid"),
        (101, None, None, "3000", "Valid"),
        (102, 3, "Subaccount", None, "Invalid"),
        (103, 4, "Standalone", None, "Invalid"),
        (104, 2, "Subaccount", "0800", "Invalid"),
        (105, 5, "Standalone", "6000", "Invalid"),
    ]
    missing = staged["stg_orders"].where(F.col("shipping_postcode").isNull())
    assert sorted(r[0] for r in missing.select("magento_order_id").collect()) == [102, 103]


def test_products(built):
    _, _, star = built
    got = rows(
        star["dim_products"],
        "magento_product_id",
        "product_key",
        "product_name",
        "price",
        "cost",
        "weight",
        "shipping_cost",
        "parent_product_key",
    )
    assert got == [
        (5, 1, "Lamp", None, None, None, None, None),
        (7, 2, "Lamp M", Decimal("12.00"), Decimal("6.01"), Decimal("0.50"), Decimal("2.00"), 1),
        (9, 3, None, None, None, None, None, None),
    ]


def test_categories_and_bridge(built):
    _, _, star = built
    got = rows(star["dim_categories"], "magento_category_id", "category_key", "parent_category_key")
    assert got == [(1, 1, None), (4, 2, 1), (6, 3, 2)]
    bridge = sorted(star["bridge_product_category"].collect(), key=lambda r: (r[0], r[1]))
    assert [tuple(r) for r in bridge] == [(2, 2, 0), (2, 3, 1), (3, 3, None)]


def test_category_names_from_values(spark, built):
    raw, _, _ = built
    text = spark.createDataFrame(
        [(1, 1, 42, "Root"), (2, 4, 42, "apple"), (3, 4, 42, "Zebra"), (4, 6, 71, "x")],
        "value_id long, entity_id long, attribute_id int, value string",
    )
    named = staging.stg_categories(raw["catalog_category_entity"], text)
    assert rows(named, "magento_category_id", "category_name") == [(1, "Root"), (4, "Zebra"), (6, None)]


def test_lines(built):
    _, _, star = built
    got = rows(star["fact_order_items"], "magento_order_item_id", "magento_order_id", "product_key", "qty_ordered", "has_cost_data")
    assert got == [(1, 100, 1, 1, "No"), (2, 100, 2, 1, "Yes"), (3, 101, None, 3, "Yes"), (4, 102, None, 1, "No")]


def test_fan_out_counts(spark):
    staged = model.build_staging(spark, shop(spark, fan_out=True))
    star = model.build_star(staged)
    counts = {name: df.count() for name, df in {**staged, **star}.items()}
    assert counts["dim_customers"] == 6
    assert counts["stg_orders"] == 8
    assert counts["fact_orders"] == 10
    assert counts["dim_products"] == 4
    assert counts["fact_order_items"] == 8
    assert counts["bridge_product_category"] == 5
    dim = star["dim_customers"]
    assert rows(dim.where(F.col("magento_customer_id") == 20), "customer_key") == [(2,), (3,)]
    assert rows(dim.where(F.col("magento_customer_id") == 30), "parent_customer_key") == [(2,)]
    assert rows(dim.where(F.col("magento_customer_id") == 50), "account_type") == [("Master",)]


def test_optional_tables_fill_supplier_names_and_addresses(spark):
    from tests.builders import raw as raw_table

    tables = shop(spark)
    tables["catalog_product_entity_int"] = raw_table(
        spark,
        "catalog_product_entity_int",
        [
            {"value_id": 1, "attribute_id": 174, "entity_id": 7, "value": 3},
            {"value_id": 2, "attribute_id": 96, "entity_id": 9, "value": 1},
        ],
    )
    tables["catalog_category_entity_varchar"] = raw_table(
        spark,
        "catalog_category_entity_varchar",
        [
            {"value_id": 1, "entity_id": 1, "attribute_id": 42, "value": "Root"},
            {"value_id": 2, "entity_id": 4, "attribute_id": 42, "value": "apple"},
            {"value_id": 3, "entity_id": 4, "attribute_id": 42, "value": "Zebra"},
        ],
    )
    tables["customer_address_entity"] = raw_table(
        spark,
        "customer_address_entity",
        [{"entity_id": 1, "parent_id": 10, "region": "North", "city": "Kin", "postcode": "0042"}],
    )
    staged = model.build_staging(spark, tables)
    assert rows(staged["stg_products"], "magento_product_id", "supplier_id") == [(5, None), (7, 3), (9, None)]
    assert rows(staged["stg_categories"], "magento_category_id", "category_name") == [(1, "Root"), (4, "Zebra"), (6, None)]
    assert rows(staged["stg_customer_address"], "magento_address_id", "magento_customer_id", "postcode") == [(1, 10, "0042")]
