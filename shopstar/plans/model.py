"""The whole reporting model built from raw tables.

``build_staging`` and ``build_star`` wire the staging and star builders in
dependency order and return the tables by name.  Staging needs only the raw
tables; orders also read the staged customers.  The star needs the staged
tables; facts and bridge read the dimensions.  An optional ``store``
callback materializes each batch of independent tables right after it is
defined, which is how the refresh writes dimensions before the facts that
look up their keys while writing the tables of one batch concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shopstar.contracts import DEFAULT_ATTRIBUTES, DEFAULT_COLLATION, AttributeIds
from shopstar.plans import staging as stg
from shopstar.plans import star

STAGING_TABLES = [
    "stg_customers",
    "stg_customer_address",
    "stg_orders",
    "stg_order_items",
    "stg_categories",
    "stg_product_category",
    "stg_products",
]
STAR_TABLES = [
    "dim_customers",
    "dim_products",
    "dim_categories",
    "fact_orders",
    "fact_order_items",
    "bridge_product_category",
]

Store = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]


def _keep(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return tables


def build_staging(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    attributes: AttributeIds = DEFAULT_ATTRIBUTES,
    collation: str | None = DEFAULT_COLLATION,
    store: Store = _keep,
) -> dict[str, DataFrame]:
    """The seven staging tables from the raw tables.

    Six of them depend on raw tables only and are stored together; the
    staged orders read the stored staged customers.
    """
    first = store(
        {
            "stg_customers": stg.stg_customers(
                raw["customer_entity"], raw["customer_group"], raw["cminds_multiuseraccounts_subaccount"]
            ),
            "stg_customer_address": stg.stg_customer_address(spark, raw.get("customer_address_entity")),
            "stg_order_items": stg.stg_order_items(raw["sales_order_item"]),
            "stg_categories": stg.stg_categories(
                raw["catalog_category_entity"], raw.get("catalog_category_entity_varchar"), attributes, collation
            ),
            "stg_product_category": stg.stg_product_category(raw["catalog_category_product"]),
            "stg_products": stg.stg_products(
                raw["catalog_product_entity"],
                raw["catalog_product_entity_varchar"],
                raw["catalog_product_entity_decimal"],
                raw["catalog_product_super_link"],
                raw.get("catalog_product_entity_int"),
                attributes,
                collation,
            ),
        }
    )
    orders = store(
        {"stg_orders": stg.stg_orders(raw["sales_order"], first["stg_customers"], raw["sales_order_address"], collation)}
    )
    return {name: {**first, **orders}[name] for name in STAGING_TABLES}


def build_star(staged: Mapping[str, DataFrame], store: Store = _keep) -> dict[str, DataFrame]:
    """The three dimensions, stored together, then the two facts and the bridge."""
    dims = store(
        {
            "dim_customers": star.dim_customers(staged["stg_customers"]),
            "dim_products": star.dim_products(staged["stg_products"]),
            "dim_categories": star.dim_categories(staged["stg_categories"]),
        }
    )
    facts = store(
        {
            "fact_orders": star.fact_orders(staged["stg_orders"], dims["dim_customers"]),
            "fact_order_items": star.fact_order_items(
                staged["stg_order_items"], dims["dim_products"], staged["stg_orders"]
            ),
            "bridge_product_category": star.bridge_product_category(
                staged["stg_product_category"], dims["dim_products"], dims["dim_categories"]
            ),
        }
    )
    return {**dims, **facts}
