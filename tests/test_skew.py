"""The pipeline on heavily skewed tables, against plain SQL (all rows generated for the test)."""

import datetime as dt
import random
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from shopstar import jobs
from tests.builders import T0, source


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    folder = tempfile.mkdtemp(prefix="shopstar-skew-")
    n_customers, n_orders, n_lines = 60, 900, 3000
    customers = [{"entity_id": c, "group_id": 1, "created_at": T0} for c in range(1, n_customers + 1)]
    customers += [{"entity_id": 7, "group_id": 1, "created_at": T0}] * (n_customers // 2)  # a third are copies
    links = [{"entity_id": i, "customer_id": c, "parent_customer_id": 7} for i, c in enumerate(range(8, 20), 1)]
    orders = []
    for o in range(1, n_orders + 1):
        kind = o % 3
        customer = 7 if kind == 0 else (None if kind == 1 else rng.randint(1, n_customers))
        orders.append({"entity_id": o, "customer_id": customer, "status": rng.choice(["complete", None]),
                       "subtotal": Decimal(rng.randint(-5, 500)), "grand_total": Decimal(rng.randint(0, 600)),
                       "shipping_address_id": o, "created_at": T0 + dt.timedelta(hours=o), "updated_at": T0})
    addresses = [{"entity_id": o, "parent_id": o, "customer_address_id": 1,
                  "address_type": "shipping" if o % 7 else "billing", "postcode": f"{o:05d}"} for o in range(1, n_orders + 1)]
    lines = []
    for i in range(1, n_lines + 1):
        product = 5 if i % 3 == 0 else (None if i % 3 == 1 and i % 2 else rng.randint(1, 40))
        lines.append({"item_id": i, "order_id": rng.randint(1, n_orders), "product_id": product,
                      "qty_ordered": Decimal("1.5"), "base_cost": None if i % 4 == 0 else Decimal("2.25")})
    products = [{"entity_id": p, "type_id": "simple", "sku": f"S{p}", "has_options": 0, "required_options": 0} for p in range(1, 41)]
    tables = {
        "customer_entity": customers,
        "customer_group": [{"customer_group_id": 1, "customer_group_code": "General"}],
        "cminds_multiuseraccounts_subaccount": links,
        "sales_order": orders,
        "sales_order_address": addresses,
        "sales_order_item": lines,
        "catalog_product_entity": products,
        "catalog_product_entity_varchar": [{"value_id": p, "attribute_id": 70, "store_id": 0, "entity_id": p, "value": f"P{p}"} for p in range(1, 41)],
        "catalog_product_entity_decimal": [{"value_id": p, "attribute_id": 74, "store_id": 0, "entity_id": p, "value": Decimal(p)} for p in range(1, 41)],
        "catalog_product_super_link": [{"link_id": 1, "product_id": 5, "parent_id": 1}, {"link_id": 2, "product_id": 5, "parent_id": 2}],
        "catalog_category_entity": [{"entity_id": 1, "parent_id": 0, "path": "1", "level": 0}],
        "catalog_category_product": [{"entity_id": p, "category_id": 1, "product_id": p} for p in range(1, 41)],
    }
    for name, rows in tables.items():
        source(spark, name, rows).repartition(3).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_skewed_tables_keep_every_row(spark, skewed):
    """A customer with k staged rows gives k * k rows for each order; a product with two parents doubles its lines."""
    staged = Counter(r["entity_id"] for r in spark.read.parquet(f"{skewed}/customer_entity.parquet").collect())
    orders = {r["entity_id"]: staged.get(r["customer_id"], 1) for r in spark.read.parquet(f"{skewed}/sales_order.parquet").collect()}
    lines = spark.read.parquet(f"{skewed}/sales_order_item.parquet").collect()
    assert jobs.dim_customers(spark, skewed).count() == sum(staged.values())
    assert jobs.fact_orders(spark, skewed).count() == sum(k * k for k in orders.values())
    assert jobs.dim_products(spark, skewed).count() == 41
    expected = sum(orders[r["order_id"]] * (2 if r["product_id"] == 5 else 1) for r in lines)
    assert jobs.fact_order_items(spark, skewed).count() == expected
