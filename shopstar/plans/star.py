"""Star schema: three dimensions, two facts and the product-category bridge.

Dimensions get dense surrogate keys (1..n by source id) and the key of their
direct parent.  Facts and the bridge swap source ids for those keys; an id
without a dimension row gives a NULL key, with no 'unknown' member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.joins import lookup, lookup_packed, packed_values, substitute_key, with_parent_key
from shopstar.operators.keys import with_surrogate_key


def dim_customers(staged_customers: DataFrame) -> DataFrame:
    """Staged customers with ``customer_key`` and their master's ``parent_customer_key``."""
    keyed = with_surrogate_key(staged_customers, ["magento_customer_id", "parent_magento_customer_id"], "customer_key")
    return with_parent_key(
        keyed, "magento_customer_id", "parent_magento_customer_id", "customer_key", "parent_customer_key"
    ).select(
        "customer_key",
        "magento_customer_id",
        "customer_group_name",
        "customer_group_id",
        "account_type",
        "parent_magento_customer_id",
        "created_at",
        "updated_at",
        "parent_customer_key",
    )


def dim_products(staged_products: DataFrame) -> DataFrame:
    """Staged products with ``product_key`` and their configurable parent's key."""
    keyed = with_surrogate_key(staged_products, ["magento_product_id", "magento_parent_product_id"], "product_key")
    return with_parent_key(
        keyed, "magento_product_id", "magento_parent_product_id", "product_key", "parent_product_key"
    ).select(
        "product_key",
        "magento_product_id",
        "sku",
        "product_type",
        "product_name",
        "price",
        "cost",
        "weight",
        "shipping_cost",
        "supplier_id",
        "magento_parent_product_id",
        "parent_product_key",
    )


def dim_categories(staged_categories: DataFrame) -> DataFrame:
    """Staged categories with ``category_key`` and the parent category's key."""
    keyed = with_surrogate_key(staged_categories, ["magento_category_id"], "category_key")
    return with_parent_key(
        keyed, "magento_category_id", "magento_parent_category_id", "category_key", "parent_category_key"
    ).select(
        "category_key",
        "magento_category_id",
        "category_name",
        "magento_parent_category_id",
        "level",
        "path",
        "parent_category_key",
    )


def fact_orders(staged_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged orders with the customer id replaced by ``customer_key``.

    Every dimension row of the buyer matches, so fan-out multiplies; guests
    and unknown buyers keep one row with a NULL key.
    """
    return substitute_key(staged_orders, customers, "magento_customer_id", "magento_customer_id", "customer_key")


def fact_order_items(staged_items: DataFrame, products: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Order lines with ``product_key`` and the order id of the matched staged order.

    A line is repeated for each row of its staged order, as in a plain join. The order ids are
    packed first, so the lines are shuffled for their products only.
    """
    keyed = lookup(
        staged_items,
        products.select("magento_product_id", "product_key"),
        "magento_product_id",
        "magento_product_id",
        ["product_key"],
    )
    return with_staged_order(keyed, staged_order_ids(staged_orders))


def staged_order_ids(staged_orders: DataFrame) -> DataFrame:
    """The ids of the staged orders and how many rows hold each, for ``with_staged_order``."""
    return packed_values(staged_orders.withColumn("__staged", F.lit(True)), "magento_order_id", "__staged")


def with_staged_order(keyed: DataFrame, order_ids: DataFrame) -> DataFrame:
    """fact_order_items rows of lines that have their ``product_key``; no order id without a staged order."""
    return lookup_packed(keyed, "magento_order_id", order_ids, "__staged").select(
        "magento_order_item_id",
        F.when(F.col("__staged"), F.col("magento_order_id")).alias("magento_order_id"),
        "product_key",
        "qty_ordered",
        "base_cost",
        "has_cost_data",
    )


def bridge_product_category(memberships: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Memberships with product and category keys; a product with p parents appears p times."""
    with_product = lookup(
        memberships,
        products.select("magento_product_id", "product_key"),
        "magento_product_id",
        "magento_product_id",
        ["product_key"],
    )
    with_category = lookup(
        with_product,
        categories.select("magento_category_id", "category_key"),
        "magento_category_id",
        "magento_category_id",
        ["category_key"],
    )
    return with_category.select("product_key", "category_key", "position")
