"""Reports over the raw, staging and star tables.

Every report aggregates before it joins wherever the result allows it: line
counts per product are taken before products meet categories, so the hot
product of the line table is a single row at join time.  Distinct counts
over fan-out rows aggregate in two steps (per entity, then per group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.contracts import DEFAULT_ATTRIBUTES, DEFAULT_COLLATION, AttributeIds
from shopstar.functions.columns import count_if, text_as_number, to_whole
from shopstar.operators.graph import ancestors
from shopstar.operators.joins import flag_exists
from shopstar.plans.staging import stg_categories
from shopstar.session import checkpoint_root



# --- hierarchies ---------------------------------------------------------


def customer_account_ancestry(links: DataFrame) -> DataFrame:
    """(customer_id, ancestor_id, depth): all masters above each linked customer."""
    closure = ancestors(links, "customer_id", "parent_customer_id")
    return closure.select(
        F.col("node").alias("customer_id"), F.col("ancestor").alias("ancestor_id"), "depth"
    )


def category_ancestry(categories: DataFrame) -> DataFrame:
    """(category_id, ancestor_id, depth): categories above each category.

    Following stops at a parent id that is no category.
    """
    ids = categories.select(F.col("entity_id").alias("__id")).distinct()
    links = categories.select("entity_id", "parent_id").join(
        ids, F.col("parent_id") == F.col("__id"), "left_semi"
    )
    closure = ancestors(links, "entity_id", "parent_id")
    return closure.select(F.col("node").alias("category_id"), F.col("ancestor").alias("ancestor_id"), "depth")


def category_subtrees(categories: DataFrame) -> DataFrame:
    """(category_id, ancestor_id): each category under itself and under every ancestor."""
    ups = category_ancestry(categories).select("category_id", "ancestor_id")
    selves = categories.select(F.col("entity_id").alias("category_id"), F.col("entity_id").alias("ancestor_id"))
    return ups.unionByName(selves).distinct()


def category_names(
    categories: DataFrame, texts: DataFrame, attributes: AttributeIds = DEFAULT_ATTRIBUTES, collation: str | None = DEFAULT_COLLATION
) -> DataFrame:
    """Each category's name, and the names from the top of the tree down to it.

    A category without name stands in paths as its id. Below a cycle there is no top, and no path.
    """
    named = stg_categories(categories, texts, attributes, collation)
    named = flag_exists(named, categories, "magento_parent_category_id", "entity_id", "has_parent")
    labels = named.select(
        F.col("magento_category_id").alias("ancestor_id"),
        F.coalesce("category_name", F.col("magento_category_id").cast("string")).alias("label"),
        (~F.col("has_parent")).alias("is_top"),
    )
    selves = named.select(F.col("magento_category_id").alias("category_id"), F.col("magento_category_id").alias("ancestor_id"), F.lit(0).alias("depth"))
    steps = category_ancestry(categories).unionByName(selves).join(labels, "ancestor_id")
    paths = steps.groupBy("category_id").agg(
        F.sort_array(F.collect_list(F.struct("depth", "label")), asc=False).getField("label").alias("labels"), F.max("is_top").alias("complete")
    )
    paths = paths.select("category_id", F.when(F.col("complete"), F.array_join("labels", " > ")).alias("named_path"))
    found = named.select(F.col("magento_category_id").alias("category_id"), "category_name")
    return found.join(paths, "category_id", "left")


def master_account_rollup(customers: DataFrame, links: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts, distinct orders and subtotal per master over its whole family."""
    ids = customers.select(F.col("entity_id").alias("master_customer_id")).distinct()
    named = links.select(F.col("parent_customer_id").alias("__parent")).distinct()
    masters = ids.join(named, F.col("master_customer_id") == F.col("__parent"), "left_semi")

    closure = customer_account_ancestry(links)
    below = closure.select(F.col("ancestor_id").alias("master_customer_id"), F.col("customer_id").alias("member"))
    family = below.join(masters, "master_customer_id", "left_semi").unionByName(
        masters.select("master_customer_id", F.col("master_customer_id").alias("member"))
    )

    # Orders are summed per buyer first, so a buyer below many masters is one row to each of them.
    placed = orders.groupBy(F.col("customer_id").alias("member")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("subtotal").alias("subtotal")
    )
    out = family.join(placed, "member", "left").groupBy("master_customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("orders").alias("orders"), F.sum("subtotal").alias("subtotal")
    )
    return out.select(
        "master_customer_id",
        F.col("accounts").cast(T.LongType()).alias("accounts"),
        F.coalesce(F.col("orders"), F.lit(0)).cast(T.LongType()).alias("orders"),
        F.col("subtotal").cast(T.DecimalType(22, 2)).alias("subtotal"),
    )


def category_product_counts(categories: DataFrame, memberships: DataFrame) -> DataFrame:
    """Distinct products per category, directly and including everything below it."""
    pairs = memberships.select("category_id", "product_id").distinct()
    direct = pairs.groupBy("category_id").agg(F.count(F.lit(1)).alias("direct_products"))
    subtrees = category_subtrees(categories)
    anywhere = (
        pairs.join(subtrees, "category_id")
        .select(F.col("ancestor_id").alias("category_id"), "product_id")
        .distinct()
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("all_products"))
    )
    out = categories.select(F.col("entity_id").alias("category_id"))
    out = out.join(direct, "category_id", "left").join(anywhere, "category_id", "left")
    return out.select(
        "category_id",
        F.coalesce(F.col("direct_products"), F.lit(0)).cast(T.LongType()).alias("direct_products"),
        F.coalesce(F.col("all_products"), F.lit(0)).cast(T.LongType()).alias("all_products"),
    )


def category_rollup_lines(categories: DataFrame, memberships: DataFrame, lines: DataFrame, level: int = 2) -> DataFrame:
    """Order lines and whole-unit quantity per category of ``level``, over its subtree."""
    tops = categories.where(F.col("level") == F.lit(level)).select(F.col("entity_id").alias("top_id"))
    subtrees = category_subtrees(categories).join(
        tops, F.col("ancestor_id") == F.col("top_id"), "left_semi"
    )
    product_tops = (
        memberships.select("category_id", "product_id")
        .join(subtrees, "category_id")
        .select("product_id", F.col("ancestor_id").alias("top_id"))
        .distinct()
    )
    per_product = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(to_whole("qty_ordered")).alias("qty"))
    )
    per_top = (
        per_product.join(product_tops, "product_id")
        .groupBy("top_id")
        .agg(F.sum("lines").alias("lines"), F.sum("qty").alias("qty"))
    )
    out = tops.join(per_top, "top_id", "left")
    return out.select(
        F.col("top_id").alias("category_id"),
        F.coalesce(F.col("lines"), F.lit(0)).cast(T.LongType()).alias("lines"),
        F.coalesce(F.col("qty"), F.lit(0)).cast(T.LongType()).alias("qty_ordered"),
    )


def stale_children_counts(categories: DataFrame) -> DataFrame:
    """Categories whose stored children_count differs from their descendants through parent_id.

    ``descendants`` counts the categories below each category at any depth;
    a NULL stored count always differs.
    """
    below = category_ancestry(categories).groupBy(F.col("ancestor_id").alias("category_id")).agg(
        F.count(F.lit(1)).alias("descendants")
    )
    out = categories.select(F.col("entity_id").alias("category_id"), "children_count").join(
        below, "category_id", "left"
    )
    counted = F.coalesce(F.col("descendants"), F.lit(0)).cast(T.LongType())
    return out.select("category_id", "children_count", counted.alias("descendants")).where(
        ~F.col("children_count").cast(T.LongType()).eqNullSafe(F.col("descendants"))
    )


# --- order and line reports ---------------------------------------------


def product_variant_rollup(lines: DataFrame) -> DataFrame:
    """Child lines rolled up to the configurable product of their parent line."""
    parent_products = lines.groupBy(F.col("item_id").alias("parent_item_id")).agg(
        F.max("product_id").alias("configurable_product_id")
    )
    children = lines.where(F.col("parent_item_id").isNotNull()).join(parent_products, "parent_item_id")
    return (
        children.where(F.col("configurable_product_id").isNotNull())
        .groupBy("configurable_product_id")
        .agg(
            F.count(F.lit(1)).alias("child_lines"),
            F.countDistinct("product_id").alias("variants"),
            F.sum(to_whole("qty_ordered")).cast(T.LongType()).alias("qty_ordered"),
        )
        .select(
            "configurable_product_id",
            F.col("child_lines").cast(T.LongType()),
            F.col("variants").cast(T.LongType()),
            F.coalesce(F.col("qty_ordered"), F.lit(0)).cast(T.LongType()).alias("qty_ordered"),
        )
    )


def coupon_usage(orders: DataFrame) -> DataFrame:
    """Orders and discount per coupon, ignoring case and outer white space."""
    trimmed = F.regexp_replace(F.col("coupon_code"), r"(?U)^\s+|\s+$", "")
    # Lower case first folds letters, such as a capital sharp s, that upper case alone keeps apart.
    code = F.upper(F.lower(trimmed))
    used = orders.where(F.col("coupon_code").isNotNull() & (F.length(trimmed) > 0))
    return used.groupBy(code.alias("coupon_code")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("discount_amount").cast(T.DecimalType(22, 2)).alias("discount"),
    )


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Orders and first and last order time per known buyer id."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )


def cost_coverage_by_product(lines: DataFrame) -> DataFrame:
    """Share of each product's lines that carry a cost."""
    out = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("base_cost").alias("lines_with_cost"))
    )
    return out.select(
        "product_id",
        "lines",
        "lines_with_cost",
        (F.col("lines_with_cost").cast(T.DoubleType()) / F.col("lines").cast(T.DoubleType())).alias("coverage"),
    )


def financials_check_summary(staged_orders: DataFrame) -> DataFrame:
    """Distinct orders per status and validity check."""
    return (
        staged_orders.select("order_status", "financials_check", "magento_order_id")
        .distinct()
        .groupBy("order_status", "financials_check")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def orders_by_shipping_region(staged_orders: DataFrame) -> DataFrame:
    """Distinct orders, buyers and guest orders per shipping region (NULL is a region)."""
    per_order = staged_orders.select("shipping_region", "magento_order_id", "magento_customer_id").distinct()
    guest_order = F.when(F.col("magento_customer_id").isNull(), F.col("magento_order_id"))
    return per_order.groupBy("shipping_region").agg(
        F.countDistinct("magento_order_id").cast(T.LongType()).alias("orders"),
        F.countDistinct("magento_customer_id").cast(T.LongType()).alias("buyers"),
        F.countDistinct(guest_order).cast(T.LongType()).alias("guest_orders"),
    )


def monthly_orders_by_account_type(placed: DataFrame) -> DataFrame:
    """Distinct orders, invalid orders and subtotal per month and buyer account type.

    ``placed`` is the staged orders or the order fact; both give the same result.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    per_order = placed.groupBy(
        month.alias("order_month"), "placed_by_account_type", "magento_order_id"
    ).agg(
        F.max("subtotal").alias("subtotal"),
        F.max(F.col("financials_check") == F.lit("Invalid")).alias("invalid"),
    )
    return per_order.groupBy("order_month", "placed_by_account_type").agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(F.col("invalid")).alias("invalid_orders"),
        F.sum("subtotal").cast(T.DecimalType(22, 2)).alias("subtotal"),
    )


# --- approximate reports -------------------------------------------------


def approx_distinct_buyers_by_region(staged_orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per shipping region."""
    return staged_orders.groupBy("shipping_region").agg(
        F.approx_count_distinct("magento_customer_id", relative_error).cast(T.DoubleType()).alias("buyers_estimate")
    )


def order_total_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of numeric grand totals per status.

    The rank error is at most 1/accuracy of each group's size.
    """
    value = text_as_number("grand_total")
    qs = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    out = orders.where(F.col("grand_total").isNotNull()).groupBy(F.col("status").alias("order_status")).agg(
        qs.alias("q")
    )
    return out.select(
        "order_status",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def frequent_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all line rows, with their line counts.

    Counts are exact: partial aggregation per product happens before the
    shuffle, so the cost is one pass over the lines whatever their skew.
    The per-product counts are checkpointed to the shared folder.
    The share is measured against all line rows, including lines without a
    product.
    """
    checkpoint_root(lines.sparkSession)
    # Counts per product are bounded by the catalogue, not by the lines; storing
    # them once lets the total and the filter read them without a second scan.
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")).checkpoint(eager=True)
    total = per_product.agg(F.sum("lines").alias("n")).first()["n"] or 0
    return per_product.where(
        F.col("product_id").isNotNull() & (F.col("lines") >= F.lit(min_share * total))
    ).select("product_id", F.col("lines").cast(T.DoubleType()).alias("lines_estimate"))
