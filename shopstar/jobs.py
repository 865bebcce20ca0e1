"""Ready-to-run jobs over a source of shop tables.

Each job takes a SparkSession and a source (see ``shopstar.sources.readers``)
and returns a DataFrame.  Jobs compose the raw extraction, staging and star
builders; they are what a scheduler or a notebook calls.  Jobs that write
(materialize, publish, refresh, streams) do so under a fresh folder in the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.contracts import DEFAULT_ATTRIBUTES, DEFAULT_COLLATION, RAW_TABLES
from shopstar.functions import columns as fx
from shopstar.operators import joins, quality
from shopstar.operators.keys import with_surrogate_key
from shopstar.plans import extract as ex
from shopstar.plans import customers, refresh, reports, sales, validation
from shopstar.plans import staging as stg
from shopstar.plans import star
from shopstar.session import new_run_dir
from shopstar.sources import sinks


# --- raw copies -------------------------------------------------------------


def extract_customer(spark: SparkSession, source: str) -> DataFrame:
    """Customer accounts: id, group and whole-second timestamps; no personal data."""
    return ex.extract(spark, source, "customer_entity")


def extract_customer_group(spark: SparkSession, source: str) -> DataFrame:
    """Customer groups with their untrimmed codes."""
    return ex.extract(spark, source, "customer_group")


def extract_subaccount(spark: SparkSession, source: str) -> DataFrame:
    """Subaccount to master links, repeats and self-links kept."""
    return ex.extract(spark, source, "cminds_multiuseraccounts_subaccount")


def extract_order(spark: SparkSession, source: str) -> DataFrame:
    """Order headers: two-decimal amounts, whole quantities, grand total as text."""
    return ex.extract(spark, source, "sales_order")


def extract_order_address(spark: SparkSession, source: str) -> DataFrame:
    """Order addresses without names, streets or phones."""
    return ex.extract(spark, source, "sales_order_address")


def extract_order_item(spark: SparkSession, source: str) -> DataFrame:
    """Order lines: whole quantities, two-decimal costs, repeats kept."""
    return ex.extract(spark, source, "sales_order_item")


def extract_product(spark: SparkSession, source: str) -> DataFrame:
    """Product entities: SKU, type and option flags."""
    return ex.extract(spark, source, "catalog_product_entity")


def extract_product_decimal(spark: SparkSession, source: str) -> DataFrame:
    """Numeric product attribute values at two decimals, store dropped."""
    return ex.extract(spark, source, "catalog_product_entity_decimal")


def extract_product_varchar(spark: SparkSession, source: str) -> DataFrame:
    """Text product attribute values per store."""
    return ex.extract(spark, source, "catalog_product_entity_varchar")


def extract_product_link(spark: SparkSession, source: str) -> DataFrame:
    """Variant to configurable product links."""
    return ex.extract(spark, source, "catalog_product_super_link")


def extract_category(spark: SparkSession, source: str) -> DataFrame:
    """The category tree: parent, path, position, level, child count."""
    return ex.extract(spark, source, "catalog_category_entity")


def extract_category_product(spark: SparkSession, source: str) -> DataFrame:
    """Product membership in categories."""
    return ex.extract(spark, source, "catalog_category_product")


# Optional source tables: these jobs work when the source holds the table.


def extract_customer_address(spark: SparkSession, source: str) -> DataFrame:
    """Addresses saved to customer profiles, without names, streets or phones."""
    return ex.extract(spark, source, "customer_address_entity")


def extract_attribute(spark: SparkSession, source: str) -> DataFrame:
    """Attribute definitions: id, entity type, code and label."""
    return ex.extract(spark, source, "eav_attribute")


def extract_attribute_option(spark: SparkSession, source: str) -> DataFrame:
    """Dropdown options of select attributes."""
    return ex.extract(spark, source, "eav_attribute_option")


def extract_option_label(spark: SparkSession, source: str) -> DataFrame:
    """Option labels per store."""
    return ex.extract(spark, source, "eav_attribute_option_value")


def extract_product_int(spark: SparkSession, source: str) -> DataFrame:
    """Integer product attribute values, such as the supplier option id."""
    return ex.extract(spark, source, "catalog_product_entity_int")


def extract_category_varchar(spark: SparkSession, source: str) -> DataFrame:
    """Text category attribute values, such as the category name."""
    return ex.extract(spark, source, "catalog_category_entity_varchar")


def stg_customer_address(spark: SparkSession, source: str) -> DataFrame:
    """Saved customer addresses renamed for staging; empty when the source has none."""
    present = ex.present_tables(spark, source)
    addresses = extract_customer_address(spark, source) if "customer_address_entity" in present else None
    return stg.stg_customer_address(spark, addresses)


# --- staging ----------------------------------------------------------------


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Customers per master link with group name and account type."""
    return stg.stg_customers(
        extract_customer(spark, source), extract_customer_group(spark, source), extract_subaccount(spark, source)
    )


def stg_orders(spark: SparkSession, source: str, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """Orders with buyer account type, shipping address and validity check."""
    return stg.stg_orders(
        extract_order(spark, source), stg_customers(spark, source), extract_order_address(spark, source), collation
    )


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Order lines with a cost-data flag."""
    return stg.stg_order_items(extract_order_item(spark, source))


def stg_categories(spark: SparkSession, source: str) -> DataFrame:
    """Categories with parent, level, path and name."""
    return stg.stg_categories(extract_category(spark, source))


def stg_product_category(spark: SparkSession, source: str) -> DataFrame:
    """Product-category memberships renamed."""
    return stg.stg_product_category(extract_category_product(spark, source))


def stg_products(spark: SparkSession, source: str, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """Products flattened from attribute values, one row per distinct parent."""
    return stg.stg_products(
        extract_product(spark, source),
        extract_product_varchar(spark, source),
        extract_product_decimal(spark, source),
        extract_product_link(spark, source),
        attributes=DEFAULT_ATTRIBUTES,
        collation=collation,
    )


# --- star -------------------------------------------------------------------


def dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """Customer dimension with dense keys and master keys."""
    return star.dim_customers(stg_customers(spark, source))


def dim_products(spark: SparkSession, source: str) -> DataFrame:
    """Product dimension with dense keys and configurable-parent keys."""
    return star.dim_products(stg_products(spark, source))


def dim_categories(spark: SparkSession, source: str) -> DataFrame:
    """Category dimension with dense keys and parent keys."""
    return star.dim_categories(stg_categories(spark, source))


def fact_orders(spark: SparkSession, source: str) -> DataFrame:
    """Order fact keyed by customer_key; guests and Invalid orders kept."""
    return star.fact_orders(stg_orders(spark, source), dim_customers(spark, source))


def fact_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Order-line fact keyed by product_key, order id from the joined order."""
    return star.fact_order_items(stg_order_items(spark, source), dim_products(spark, source), stg_orders(spark, source))


def bridge_product_category(spark: SparkSession, source: str) -> DataFrame:
    """Bridge of product and category keys with position."""
    return star.bridge_product_category(
        stg_product_category(spark, source), dim_products(spark, source), dim_categories(spark, source)
    )


# --- building blocks, each on a real table ---------------------------------


def project_rename(spark: SparkSession, source: str) -> DataFrame:
    """Memberships with columns picked, ordered and renamed."""
    mapping = {"magento_product_id": "product_id", "magento_category_id": "category_id", "position": "position"}
    return ex.project(ex.read_extracted_columns(spark, source, "catalog_category_product"), mapping)


def privacy_projection(spark: SparkSession, source: str) -> DataFrame:
    """Customer accounts reduced to the allowed, non-personal columns."""
    allowed = ["entity_id", "group_id", "created_at", "updated_at"]
    return ex.keep_allowed(ex.read_source(spark, source, "customer_entity", allowed), allowed)


def trim_text(spark: SparkSession, source: str) -> DataFrame:
    """Group codes with outer spaces removed."""
    return stg.group_names(extract_customer_group(spark, source))


def classify_first_match(spark: SparkSession, source: str) -> DataFrame:
    """Account type per distinct customer: Subaccount, Master, else Standalone."""
    customers = extract_customer(spark, source).select("entity_id").distinct()
    links = extract_subaccount(spark, source)
    sub = joins.flag_exists(customers, links, "entity_id", "customer_id", "__sub", spread_nulls=False)
    both = joins.flag_exists(sub, links, "entity_id", "parent_customer_id", "__master", spread_nulls=False)
    kind = fx.classify([(F.col("__sub"), "Subaccount"), (F.col("__master"), "Master")], "Standalone")
    return both.select(F.col("entity_id").alias("magento_customer_id"), kind.alias("account_type"))


def presence_flag(spark: SparkSession, source: str) -> DataFrame:
    """Yes/No cost flag per order line."""
    items = ex.read_source(spark, source, "sales_order_item", ["item_id", "base_cost"])
    return items.select("item_id", fx.presence_flag("base_cost").alias("has_cost_data"))


def validity_flag(spark: SparkSession, source: str) -> DataFrame:
    """Valid/Invalid check of each order's subtotal and grand total."""
    return extract_order(spark, source).select("entity_id", stg.financials_check().alias("financials_check"))


def conform_types(spark: SparkSession, source: str) -> DataFrame:
    """Order-line quantity and cost converted to the raw types."""
    return extract_order_item(spark, source).select("item_id", "qty_ordered", "base_cost")


def text_as_number(spark: SparkSession, source: str) -> DataFrame:
    """Text grand totals read as numbers by their numeric prefix."""
    orders = extract_order(spark, source)
    return orders.select("entity_id", "grand_total", fx.text_as_number("grand_total").alias("grand_total_value"))


def eav_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Numeric product attributes as price, cost, weight and shipping cost columns."""
    from shopstar.operators.eav import pivot_attributes

    return pivot_attributes(extract_product_decimal(spark, source), "entity_id", DEFAULT_ATTRIBUTES.product_numeric())


def attach_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Products with their attribute values as named columns."""
    flat = stg.product_attributes(
        extract_product(spark, source), extract_product_varchar(spark, source), extract_product_decimal(spark, source)
    )
    return flat.select(
        "entity_id", "sku", "type_id", "product_name", "price", "cost", "weight", "shipping_cost", "supplier_id"
    )


def surrogate_key(spark: SparkSession, source: str) -> DataFrame:
    """Customer rows numbered 1..n by id, densely, without a single partition."""
    ids = extract_customer(spark, source).select("entity_id")
    return with_surrogate_key(ids, ["entity_id"], "customer_key").select("entity_id", "customer_key")


def lookup_join(spark: SparkSession, source: str) -> DataFrame:
    """Customers with their untrimmed group code; unknown groups give NULL."""
    customers = extract_customer(spark, source).select("entity_id", "group_id")
    groups = extract_customer_group(spark, source)
    return joins.lookup(customers, groups, "group_id", "customer_group_id", ["customer_group_code"])


def filtered_lookup_join(spark: SparkSession, source: str) -> DataFrame:
    """Each order with its shipping address rows, or once with NULLs."""
    orders = extract_order(spark, source).select("entity_id")
    shipped = stg.with_shipping_address(orders, extract_order_address(spark, source))
    return shipped.select(
        "entity_id", "shipping_address_row_id", "shipping_region", "shipping_city", "shipping_postcode"
    )


def exists_flag(spark: SparkSession, source: str) -> DataFrame:
    """Each customer row flagged when it is anyone's master account."""
    customers = extract_customer(spark, source).select("entity_id")
    return joins.flag_exists(customers, extract_subaccount(spark, source), "entity_id", "parent_customer_id", "is_master")


def resolve_parent_key(spark: SparkSession, source: str) -> DataFrame:
    """Categories numbered by id, each with its direct parent's key."""
    cats = extract_category(spark, source).select("entity_id", "parent_id")
    keyed = with_surrogate_key(cats, ["entity_id"], "category_key")
    return joins.with_parent_key(keyed, "entity_id", "parent_id", "category_key", "parent_category_key").select(
        "entity_id", "parent_id", "category_key", "parent_category_key"
    )


def substitute_key(spark: SparkSession, source: str) -> DataFrame:
    """Order lines with the product id swapped for product_key."""
    items = ex.read_source(spark, source, "sales_order_item", ["item_id", "product_id"])
    return joins.substitute_key(items, dim_products(spark, source), "product_id", "magento_product_id", "product_key")


# --- constraint checks and quarantine ---------------------------------------


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Keys of the twelve source tables that repeat or are NULL."""
    return validation.primary_key_violations(validation.read_sources(spark, source)).select(
        "table_name", "key_value", "rows"
    )


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    """Reference values without a parent row, per declared reference."""
    return validation.foreign_key_violations(validation.read_sources(spark, source)).select(
        "child_table", "child_column", "value", "rows"
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """NULL counts of every required raw column."""
    return validation.not_null_violations(validation.read_sources(spark, source)).select(
        "table_name", "column_name", "rows"
    )


def check_domain(spark: SparkSession, source: str) -> DataFrame:
    """Values too long for their declared length or outside their raw type."""
    tables = validation.read_sources(spark, source, validation.DOMAIN_TABLES)
    return validation.domain_violations(tables).select("table_name", "column_name", "rows")


def quarantine_raw_rows(spark: SparkSession, source: str) -> DataFrame:
    """Every source row breaking a raw-layer rule, with table, rule and column.

    The list is the side output of a raw load in report mode: the load writes
    it next to the raw tables, and the job returns it as stored.  Source rows
    are never changed.
    """
    raw = new_run_dir(spark, "raw")
    refresh.refresh_raw(spark, source, raw, on_violation="report", optional=False)
    return refresh.read_raw_table(spark, raw, refresh.VIOLATIONS_TABLE)


# --- audits -----------------------------------------------------------------


def audit_row_count(spark: SparkSession, source: str) -> DataFrame:
    """Number of staged customer rows, fan-out rows included."""
    return quality.row_count(stg_customers(spark, source))


def audit_missing_group(spark: SparkSession, source: str) -> DataFrame:
    """Staged customers without a group name."""
    return quality.missing(stg_customers(spark, source), "customer_group_name")


def audit_account_types(spark: SparkSession, source: str) -> DataFrame:
    """Staged customer rows per account type."""
    return quality.distribution(stg_customers(spark, source), "account_type", "customers")


def audit_missing_shipping(spark: SparkSession, source: str) -> DataFrame:
    """Staged orders without a shipping postcode."""
    return quality.missing(
        stg_orders(spark, source),
        "shipping_postcode",
        ["magento_order_id", "order_status", "grand_total", "total_qty_ordered"],
    )


def _star_model(spark: SparkSession, source: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Staging and reporting tables, each built once and read back from a fresh folder."""
    return refresh.build_and_store(spark, ex.extract_all(spark, source, optional=False), new_run_dir(spark, "model"))


def fanout_report(spark: SparkSession, source: str) -> DataFrame:
    """Source ids on more than one row of tables meant to hold one row per entity."""
    staged, stars = _star_model(spark, source)
    checks = [
        ("stg_customers", staged["stg_customers"], "magento_customer_id"),
        ("dim_customers", stars["dim_customers"], "magento_customer_id"),
        ("stg_orders", staged["stg_orders"], "magento_order_id"),
        ("fact_orders", stars["fact_orders"], "magento_order_id"),
        ("stg_products", staged["stg_products"], "magento_product_id"),
        ("dim_products", stars["dim_products"], "magento_product_id"),
        ("fact_order_items", stars["fact_order_items"], "magento_order_item_id"),
    ]
    frames = [
        quality.repeated_ids(df.select(col), col).select(F.lit(name).alias("table_name"), "source_id", "rows")
        for name, df, col in checks
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


STAR_KEY_CHECKS = [
    ("fact_orders", "customer_key", "dim_customers", "customer_key"),
    ("fact_order_items", "product_key", "dim_products", "product_key"),
    ("bridge_product_category", "product_key", "dim_products", "product_key"),
    ("bridge_product_category", "category_key", "dim_categories", "category_key"),
    ("dim_customers", "parent_customer_key", "dim_customers", "customer_key"),
    ("dim_products", "parent_product_key", "dim_products", "product_key"),
    ("dim_categories", "parent_category_key", "dim_categories", "category_key"),
]


def star_integrity(stars: dict[str, DataFrame]) -> DataFrame:
    """NULL and dangling surrogate keys of the facts, bridge and dimension parents."""
    frames = [
        quality.key_integrity(stars[table].select(col), col, stars[dim].select(key), key).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "null_rows", "dangling_rows"
        )
        for table, col, dim, key in STAR_KEY_CHECKS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def star_integrity_check(spark: SparkSession, source: str) -> DataFrame:
    """NULL and dangling surrogate keys over the six reporting tables."""
    return star_integrity(_star_model(spark, source)[1])


# --- reports ----------------------------------------------------------------


def customer_account_ancestry(spark: SparkSession, source: str) -> DataFrame:
    """All masters above each linked customer, with the shortest distance."""
    return reports.customer_account_ancestry(extract_subaccount(spark, source))


def category_ancestry(spark: SparkSession, source: str) -> DataFrame:
    """All categories above each category, with their distance."""
    return reports.category_ancestry(extract_category(spark, source))


def master_account_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Orders and subtotal per master account over all its subaccounts."""
    return reports.master_account_rollup(
        extract_customer(spark, source), extract_subaccount(spark, source), extract_order(spark, source)
    )


def monthly_orders_by_account_type(spark: SparkSession, source: str) -> DataFrame:
    """Monthly distinct orders, invalid orders and subtotal by buyer account type."""
    return reports.monthly_orders_by_account_type(stg_orders(spark, source))


def orders_by_shipping_region(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders, buyers and guest orders per shipping region."""
    return reports.orders_by_shipping_region(stg_orders(spark, source))


def product_variant_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Child order lines rolled up to their configurable product."""
    return reports.product_variant_rollup(ex.read_source(spark, source, "sales_order_item"))


def category_product_counts(spark: SparkSession, source: str) -> DataFrame:
    """Products per category, directly and over its subtree."""
    return reports.category_product_counts(extract_category(spark, source), extract_category_product(spark, source))


def category_rollup_lines(spark: SparkSession, source: str) -> DataFrame:
    """Order lines and quantity per top-level category over its subtree."""
    return reports.category_rollup_lines(
        extract_category(spark, source),
        extract_category_product(spark, source),
        ex.read_source(spark, source, "sales_order_item", ["product_id", "qty_ordered"]),
    )


def stale_children_counts(spark: SparkSession, source: str) -> DataFrame:
    """Categories whose stored child count differs from the descendants counted through parents."""
    return reports.stale_children_counts(extract_category(spark, source))


def coupon_usage(spark: SparkSession, source: str) -> DataFrame:
    """Orders and discount per coupon code, ignoring case and outer spaces."""
    return reports.coupon_usage(extract_order(spark, source))


def customer_order_history(spark: SparkSession, source: str) -> DataFrame:
    """Orders and first and last order time per buyer."""
    return reports.customer_order_history(extract_order(spark, source))


def cost_coverage_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Share of each product's order lines that carry cost data."""
    return reports.cost_coverage_by_product(
        ex.read_source(spark, source, "sales_order_item", ["product_id", "base_cost"])
    )


def financials_check_summary(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders per status and validity check."""
    return reports.financials_check_summary(stg_orders(spark, source))


def approx_distinct_buyers_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct buyers per shipping region."""
    return reports.approx_distinct_buyers_by_region(stg_orders(spark, source))


def order_total_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median, p90 and p99 of grand totals per status."""
    return reports.order_total_quantiles(extract_order(spark, source))


def approx_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Products on at least one percent of order lines, with line counts."""
    return reports.frequent_products(ex.read_source(spark, source, "sales_order_item", ["product_id"]))


# --- sales, over unrounded source values ---------------------------------------


def _prices(spark: SparkSession, source: str) -> DataFrame:
    return ex.read_source(spark, source, "sales_order_item_price", ["item_id", "base_price"])


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Orders that hold both of two products, and how far that exceeds chance."""
    return sales.products_bought_together(
        ex.read_source(spark, source, "sales_order_item", ["order_id", "product_id", "parent_item_id"])
    )


def customer_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Customers who order again, by month of first order and months since."""
    return sales.customer_cohorts(ex.read_source(spark, source, "sales_order", ["customer_id", "created_at"]))


def reconcile_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders that disagree with their lines' quantities or with the parts of their total."""
    return sales.reconcile_orders(ex.read_source(spark, source, "sales_order"), ex.read_source(spark, source, "sales_order_item"))


def revenue_by_product_month(spark: SparkSession, source: str) -> DataFrame:
    """Line revenue per product and month of the order."""
    return sales.revenue_by_product_month(
        ex.read_source(spark, source, "sales_order_item"),
        _prices(spark, source),
        ex.read_source(spark, source, "sales_order", ["entity_id", "created_at"]),
    )


def supplier_names(spark: SparkSession, source: str) -> DataFrame:
    """Each product's supplier option with its default-store label."""
    return sales.supplier_names(
        ex.read_source(spark, source, "catalog_product_entity", ["entity_id"]),
        ex.read_source(spark, source, "catalog_product_entity_int", ["attribute_id", "entity_id", "value"]),
        ex.read_source(spark, source, "eav_attribute_option_value", ["option_id", "store_id", "value"]),
    )


def supplier_margin_report(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, known cost and margin of order lines per supplier."""
    return sales.supplier_margin_report(
        ex.read_source(spark, source, "sales_order_item"), _prices(spark, source), supplier_names(spark, source)
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Products ranked by revenue and classed by their share of the total."""
    return sales.product_abc_classes(ex.read_source(spark, source, "sales_order_item"), _prices(spark, source))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Orders, buyers and subtotal by year, account type and region, with all subtotals."""
    return sales.sales_cube(stg_orders(spark, source))


def category_names(spark: SparkSession, source: str) -> DataFrame:
    """Each category's name and its named path, from a source that holds category texts."""
    return reports.category_names(extract_category(spark, source), extract_category_varchar(spark, source))


def category_sales_report(spark: SparkSession, source: str, names: DataFrame | None = None) -> DataFrame:
    """Orders and revenue per category and year; ``names`` replaces the names that the source holds."""
    return sales.category_sales_report(
        ex.read_source(spark, source, "sales_order_item"),
        _prices(spark, source),
        ex.read_source(spark, source, "sales_order", ["entity_id", "created_at"]),
        extract_category_product(spark, source),
        reports.category_subtrees(extract_category(spark, source)),
        category_names(spark, source) if names is None else names,
    )


# --- customers over time -------------------------------------------------------


def account_type_history(spark: SparkSession, source: str) -> DataFrame:
    """Each customer's account types over time, with the orders placed while each held."""
    links = T.StructType.fromDDL("customer_id long, parent_customer_id long, created_at timestamp_ntz")
    return customers.account_type_history(
        ex.read_source(spark, source, "customer_entity", ["entity_id"]),
        ex.read_source(spark, source, "cminds_multiuseraccounts_subaccount", schema=links),
        ex.read_source(spark, source, "sales_order", ["customer_id", "created_at", "subtotal"]),
    )


def reorder_probability(spark: SparkSession, source: str) -> DataFrame:
    """How likely each customer was to order again within 90 days, and whether they did."""
    return customers.reorder_probability(ex.read_source(spark, source, "sales_order", ["customer_id", "created_at"]))


# --- sources, sinks and refreshes -------------------------------------------


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Full read-only scan of chosen order-line columns, source types kept."""
    return refresh.read_source_table(spark, source, "sales_order_item", ["item_id", "order_id", "product_id", "qty_ordered"])


def materialize(spark: SparkSession, source: str) -> DataFrame:
    """Staged order lines stored as a table in a fresh namespace and read back."""
    target = new_run_dir(spark, "materialize")
    return sinks.materialize(stg_order_items(spark, source), target, "stg_order_items")


def typed_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Order headers loaded into their raw schema with comments, violations reported."""
    target = new_run_dir(spark, "snapshot")
    orders = validation.read_sources(spark, source, ["sales_order"])["sales_order"]
    parents = {"customer_entity": ex.read_source(spark, source, "customer_entity", ["entity_id"])}
    stored, _ = refresh.snapshot(orders, RAW_TABLES["sales_order"], target, on_violation="report", parents=parents)
    return stored


def refresh_raw(spark: SparkSession, source: str) -> DataFrame:
    """All twelve raw tables refreshed into a fresh namespace, violations reported."""
    return refresh.refresh_raw(spark, source, new_run_dir(spark, "raw"), on_violation="report", optional=False)


def refresh_star(spark: SparkSession, source: str) -> DataFrame:
    """Staging and star rebuilt from a fresh raw copy; rows per written table."""
    raw = new_run_dir(spark, "raw")
    refresh.refresh_raw(spark, source, raw, on_violation="report", optional=False)
    return refresh.refresh_star(spark, raw, new_run_dir(spark, "star"))


def publish_star(spark: SparkSession, source: str) -> DataFrame:
    """The six reporting tables published together to a fresh sink."""
    return refresh.publish_star(_star_model(spark, source)[1], new_run_dir(spark, "sink"))


def refresh_all(spark: SparkSession, source: str) -> DataFrame:
    """End-to-end refresh into fresh folders: raw, staging and star, then publication."""
    base = new_run_dir(spark, "refresh")
    return refresh.refresh_all(
        spark, source, f"{base}/raw", f"{base}/star", f"{base}/sink", on_violation="report", optional=False
    )


def audit_star_tables(spark: SparkSession, source: str) -> DataFrame:
    """Census of the six reporting tables after publishing them to a fresh sink."""
    sink = new_run_dir(spark, "sink")
    refresh.publish_star(_star_model(spark, source)[1], sink)
    return refresh.star_census(spark, sink)
