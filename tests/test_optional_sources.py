"""Optional source tables read from a folder (rows made up for the test)."""

import tempfile
from decimal import Decimal

from shopstar import jobs
from shopstar.plans import refresh
from tests.builders import T0, source
from tests.test_refresh import small_source, write_source


def test_optional_tables_are_extracted_staged_and_refreshed(spark):
    folder = tempfile.mkdtemp(prefix="shopstar-optional-")
    tables = small_source(spark)
    tables["customer_address_entity"] = source(spark, "customer_address_entity", [
        {"entity_id": 1, "parent_id": 10, "region": "North", "city": "Kin", "postcode": "0042",
         "created_at": T0.replace(microsecond=600000)},
    ])
    tables["eav_attribute"] = source(spark, "eav_attribute", [
        {"attribute_id": 174, "entity_type_id": 4, "attribute_code": "supplier", "frontend_label": "Supplier"},
    ])
    tables["eav_attribute_option"] = source(spark, "eav_attribute_option", [{"option_id": 3, "attribute_id": 174, "sort_order": 1}])
    tables["eav_attribute_option_value"] = source(spark, "eav_attribute_option_value", [
        {"value_id": 1, "option_id": 3, "store_id": 0, "value": "Acme"},
    ])
    tables["catalog_product_entity_int"] = source(spark, "catalog_product_entity_int", [
        {"value_id": 1, "attribute_id": 174, "entity_id": 5, "value": 3},
    ])
    tables["catalog_category_entity_varchar"] = source(spark, "catalog_category_entity_varchar", [
        {"value_id": 1, "entity_id": 1, "attribute_id": 42, "value": "Root"},
    ])
    src = f"{folder}/source"
    write_source(spark, src, tables)

    address = jobs.extract_customer_address(spark, src).collect()[0]
    assert (address["postcode"], address["created_at"]) == ("0042", T0.replace(second=1))
    assert jobs.extract_option_label(spark, src).collect()[0]["value"] == "Acme"
    assert [tuple(r) for r in jobs.stg_customer_address(spark, src).collect()] == [(1, 10, "North", "Kin", "0042")]
    assert jobs.extract_attribute(spark, src).count() == 1
    assert jobs.extract_attribute_option(spark, src).count() == 1
    assert jobs.extract_category_varchar(spark, src).count() == 1
    assert jobs.extract_product_int(spark, src).collect()[0]["value"] == 3

    counts = dict(refresh.refresh_raw(spark, src, f"{folder}/raw", on_violation="report").collect())
    assert counts["eav_attribute_option_value"] == 1 and counts["customer_address_entity"] == 1
    written = dict(refresh.refresh_star(spark, f"{folder}/raw", f"{folder}/star").collect())
    assert written["stg_customer_address"] == 1
    products = refresh.read_raw(spark, f"{folder}/raw")["catalog_product_entity_int"]
    assert products.count() == 1
    star = refresh.sinks.read_table(spark, f"{folder}/star", "dim_products").collect()
    assert [(r["magento_product_id"], r["supplier_id"], r["price"]) for r in star] == [(5, 3, Decimal("10.00"))]
    categories = refresh.sinks.read_table(spark, f"{folder}/star", "dim_categories").collect()
    assert [r["category_name"] for r in categories] == ["Root"]


def test_stg_customer_address_is_empty_without_the_table(spark):
    folder = tempfile.mkdtemp(prefix="shopstar-optional-")
    write_source(spark, f"{folder}/source", small_source(spark))
    df = jobs.stg_customer_address(spark, f"{folder}/source")
    assert df.count() == 0
    assert df.columns == ["magento_address_id", "magento_customer_id", "region", "city", "postcode"]
