"""Staging tables: the raw layer flattened into working tables.

Row counts follow the joins exactly: nothing is de-duplicated silently.  A
customer with k master links gives k staged rows, an order with s shipping
rows gives k*s rows, and a product with p distinct parents gives p rows.
The fan-out report lists such ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.contracts import DEFAULT_ATTRIBUTES, DEFAULT_COLLATION, AttributeIds
from shopstar.functions.columns import (
    classify,
    equals_text,
    presence_flag,
    text_as_number,
    trim_spaces,
    validity_flag,
)
from shopstar.operators.eav import pivot_attributes
from shopstar.operators.joins import flag_exists, lookup, lookup_packed, packed_values

STG_CUSTOMER_ADDRESS_SCHEMA = T.StructType(
    [
        T.StructField("magento_address_id", T.LongType()),
        T.StructField("magento_customer_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postcode", T.StringType()),
    ]
)



def group_names(groups: DataFrame) -> DataFrame:
    """Group id and code with outer spaces removed."""
    return groups.select("customer_group_id", trim_spaces("customer_group_code").alias("customer_group_name"))


def account_types(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Customers with their master link (k links give k rows) and account type.

    'Subaccount' if the row has a master, else 'Master' if any link names
    the customer as master, else 'Standalone'.
    """
    linked = lookup(
        customers,
        links.select("customer_id", "parent_customer_id"),
        "entity_id",
        "customer_id",
        ["parent_customer_id"],
        spread_nulls=False,
    )
    flagged = flag_exists(linked, links, "entity_id", "parent_customer_id", "__is_master", spread_nulls=False)
    kind = classify(
        [(F.col("parent_customer_id").isNotNull(), "Subaccount"), (F.col("__is_master"), "Master")],
        "Standalone",
    )
    return flagged.withColumn("account_type", kind).drop("__is_master")


def stg_customers(customers: DataFrame, groups: DataFrame, links: DataFrame) -> DataFrame:
    """One row per customer row and master link, with group name and account type."""
    typed = account_types(customers, links)
    names = group_names(groups)
    named = typed.join(names, typed["group_id"] == names["customer_group_id"], "left")
    return named.select(
        F.col("entity_id").alias("magento_customer_id"),
        "customer_group_name",
        F.col("group_id").alias("customer_group_id"),
        "account_type",
        F.col("parent_customer_id").alias("parent_magento_customer_id"),
        "created_at",
        "updated_at",
    )


def stg_customer_address(spark: SparkSession, addresses: DataFrame | None = None) -> DataFrame:
    """Saved customer addresses; empty with its declared columns when none are supplied."""
    if addresses is None:
        return spark.createDataFrame([], STG_CUSTOMER_ADDRESS_SCHEMA)
    return addresses.select(
        F.col("entity_id").alias("magento_address_id"),
        F.col("parent_id").alias("magento_customer_id"),
        "region",
        "city",
        "postcode",
    )


def shipping_rows(addresses: DataFrame, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """Order addresses whose type is 'shipping', compared under ``collation``."""
    return addresses.where(equals_text("address_type", "shipping", collation))


def with_shipping_address(orders: DataFrame, addresses: DataFrame, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """Each order times each of its shipping rows, or once with NULLs."""
    ship = shipping_rows(addresses, collation).select(
        F.col("parent_id"),
        F.col("entity_id").alias("shipping_address_row_id"),
        F.col("region").alias("shipping_region"),
        F.col("city").alias("shipping_city"),
        F.col("postcode").alias("shipping_postcode"),
    )
    return lookup(
        orders,
        ship,
        "entity_id",
        "parent_id",
        ["shipping_address_row_id", "shipping_region", "shipping_city", "shipping_postcode"],
        spread_nulls=False,
    )


STG_ORDER_COLUMNS = [
    "magento_order_id",
    "magento_customer_id",
    "placed_by_account_type",
    "order_status",
    "created_at",
    "updated_at",
    "total_qty_ordered",
    "subtotal",
    "shipping_amount",
    "shipping_tax_amount",
    "discount_amount",
    "coupon_code",
    "grand_total",
    "shipping_region",
    "shipping_city",
    "shipping_postcode",
    "financials_check",
]


def financials_check() -> F.Column:
    """'Invalid' when subtotal or the numeric grand total is missing or negative."""
    return validity_flag("subtotal", text_as_number("grand_total"))


def stg_orders(
    orders: DataFrame,
    staged_customers: DataFrame,
    addresses: DataFrame,
    collation: str | None = DEFAULT_COLLATION,
) -> DataFrame:
    """Orders with the buyer's account type, shipping address and validity check."""
    shipped = with_shipping_address(orders, addresses, collation)
    buyers = packed_values(staged_customers, "magento_customer_id", "account_type")
    typed = lookup_packed(shipped, "customer_id", buyers, "placed_by_account_type")
    return typed.select(
        F.col("entity_id").alias("magento_order_id"),
        F.col("customer_id").alias("magento_customer_id"),
        "placed_by_account_type",
        F.col("status").alias("order_status"),
        "created_at",
        "updated_at",
        "total_qty_ordered",
        "subtotal",
        "shipping_amount",
        "shipping_tax_amount",
        "discount_amount",
        "coupon_code",
        "grand_total",
        "shipping_region",
        "shipping_city",
        "shipping_postcode",
        financials_check().alias("financials_check"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Order lines with ids, quantity, cost and a Yes/No cost flag; nothing merged."""
    return items.select(
        F.col("item_id").alias("magento_order_item_id"),
        F.col("order_id").alias("magento_order_id"),
        F.col("product_id").alias("magento_product_id"),
        "qty_ordered",
        "base_cost",
        presence_flag("base_cost").alias("has_cost_data"),
    )


def stg_categories(
    categories: DataFrame,
    category_text: DataFrame | None = None,
    attributes: AttributeIds = DEFAULT_ATTRIBUTES,
    collation: str | None = DEFAULT_COLLATION,
) -> DataFrame:
    """Categories with parent, level, path and name.

    Without category text values the name is NULL on every row.
    """
    base = categories.select(
        F.col("entity_id").alias("magento_category_id"),
        F.col("parent_id").alias("magento_parent_category_id"),
        "level",
        "path",
    )
    if category_text is None:
        return base.withColumn("category_name", F.lit(None).cast(T.StringType()))
    names = pivot_attributes(
        category_text, "entity_id", {"category_name": attributes.category_name}, text=True, text_collation=collation
    )
    return lookup(base, names, "magento_category_id", "entity_id", ["category_name"], spread_nulls=False)


def stg_product_category(memberships: DataFrame) -> DataFrame:
    """Product-category memberships renamed; repeated pairs stay."""
    return memberships.select(
        F.col("product_id").alias("magento_product_id"),
        F.col("category_id").alias("magento_category_id"),
        "position",
    )


def product_attributes(
    products: DataFrame,
    text_values: DataFrame,
    decimal_values: DataFrame,
    int_values: DataFrame | None = None,
    attributes: AttributeIds = DEFAULT_ATTRIBUTES,
    collation: str | None = DEFAULT_COLLATION,
) -> DataFrame:
    """Products with name, price, cost, weight, shipping cost and supplier id.

    The name is the greatest default-store (store 0) value under
    ``collation``; numeric attributes are the greatest over all stores.
    Without integer values the supplier id is NULL.
    """
    names = pivot_attributes(
        text_values,
        "entity_id",
        {"product_name": attributes.product_name},
        where=F.col("store_id") == F.lit(0),
        text=True,
        text_collation=collation,
    )
    numbers = pivot_attributes(decimal_values, "entity_id", attributes.product_numeric())
    out = lookup(products, names, "entity_id", "entity_id", ["product_name"], spread_nulls=False)
    out = lookup(out, numbers, "entity_id", "entity_id", list(attributes.product_numeric()), spread_nulls=False)
    if int_values is None:
        return out.withColumn("supplier_id", F.lit(None).cast(T.IntegerType()))
    suppliers = pivot_attributes(int_values, "entity_id", {"supplier_id": attributes.supplier})
    return lookup(out, suppliers, "entity_id", "entity_id", ["supplier_id"], spread_nulls=False)


def stg_products(
    products: DataFrame,
    text_values: DataFrame,
    decimal_values: DataFrame,
    links: DataFrame,
    int_values: DataFrame | None = None,
    attributes: AttributeIds = DEFAULT_ATTRIBUTES,
    collation: str | None = DEFAULT_COLLATION,
) -> DataFrame:
    """One row per product and distinct configurable parent; identical links collapse."""
    flat = product_attributes(products, text_values, decimal_values, int_values, attributes, collation)
    parents = links.select("product_id", "parent_id").distinct()
    linked = lookup(flat, parents, "entity_id", "product_id", ["parent_id"], spread_nulls=False)
    return linked.select(
        F.col("entity_id").alias("magento_product_id"),
        "sku",
        F.col("type_id").alias("product_type"),
        F.col("parent_id").alias("magento_parent_product_id"),
        "product_name",
        "price",
        "cost",
        "weight",
        "shipping_cost",
        "supplier_id",
    )
