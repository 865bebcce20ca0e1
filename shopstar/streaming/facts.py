"""Keeping the order facts current while source rows arrive as a stream.

New order headers (or order lines) are read with Structured Streaming as a
file stream of the source table.  Each micro-batch is converted to the raw
types and joined to static lookup tables: the shipping rows and the buyer's
staged-and-dimension rows for orders, the product dimension and the staged
orders' ids for lines.  These lookups are built once and stored
before the stream starts, so a micro-batch never recomputes a dimension.

No operator keeps state, so rows are never dropped for being late: a
backfilled order with an old ``created_at`` is joined like any other.  The
Parquet sink and the checkpoint together give exactly-once output: after a
stop, a restart from the same checkpoint continues where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstar.contracts import DEFAULT_COLLATION, RAW_TABLES
from shopstar.operators.joins import lookup
from shopstar.plans.extract import conform
from shopstar.plans.staging import STG_ORDER_COLUMNS, financials_check, shipping_rows, stg_order_items
from shopstar.plans.star import staged_order_ids, with_staged_order
from shopstar.sources import sinks


def order_lookups(
    staged_customers: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    collation: str | None = DEFAULT_COLLATION,
) -> tuple[DataFrame, DataFrame]:
    """Static sides of the order stream: buyers and shipping rows.

    A buyer with k master links has k staged rows and k dimension rows, and
    the batch fact multiplies both, so the buyer side holds all k*k pairs.
    """
    staged = staged_customers.select(
        F.col("magento_customer_id").alias("__buyer"), F.col("account_type").alias("placed_by_account_type")
    )
    keys = customers.select(F.col("magento_customer_id").alias("__buyer"), "customer_key")
    buyers = staged.join(keys, "__buyer")
    ship = shipping_rows(addresses, collation).select(
        F.col("parent_id").alias("__order"),
        F.col("region").alias("shipping_region"),
        F.col("city").alias("shipping_city"),
        F.col("postcode").alias("shipping_postcode"),
    )
    return buyers, ship


def order_facts(orders: DataFrame, buyers: DataFrame, shipping: DataFrame) -> DataFrame:
    """fact_orders rows of a batch or stream of source order headers."""
    raw = conform(orders, RAW_TABLES["sales_order"])
    with_ship = raw.join(shipping, raw["entity_id"] == shipping["__order"], "left")
    with_buyer = lookup(with_ship, buyers, "customer_id", "__buyer", ["customer_key", "placed_by_account_type"])
    staged = with_buyer.select(
        F.col("entity_id").alias("magento_order_id"),
        "customer_key",
        "placed_by_account_type",
        F.col("status").alias("order_status"),
        *[c for c in STG_ORDER_COLUMNS[4:13]],
        "shipping_region",
        "shipping_city",
        "shipping_postcode",
        financials_check().alias("financials_check"),
    )
    return staged


def line_lookups(products: DataFrame, staged_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Static sides of the line stream: product keys and the packed ids of the staged orders."""
    keys = products.select(F.col("magento_product_id").alias("__product"), "product_key")
    return keys, staged_order_ids(staged_orders)


def line_facts(lines: DataFrame, product_keys: DataFrame, order_ids: DataFrame) -> DataFrame:
    """fact_order_items rows of a batch or stream of source order lines."""
    staged = stg_order_items(conform(lines, RAW_TABLES["sales_order_item"]))
    keyed = lookup(staged, product_keys, "magento_product_id", "__product", ["product_key"])
    return with_staged_order(keyed, order_ids)


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one source table, read with its declared source schema.

    Files are taken oldest first; ``files_per_batch`` caps a micro-batch,
    otherwise each batch takes every file that arrived since the last one.
    """
    reader = spark.readStream.schema(RAW_TABLES[table].source_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def append_to(facts: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream of fact rows to a Parquet folder, exactly once."""
    writer = facts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def run_order_stream(
    spark: SparkSession,
    stream_folder: str,
    lookups_folder: str,
    staged_customers: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    collation: str | None = DEFAULT_COLLATION,
) -> StreamingQuery:
    """Store the order lookups, then start the order-fact stream."""
    buyers, ship = order_lookups(staged_customers, customers, addresses, collation)
    buyers = sinks.materialize(buyers, lookups_folder, "order_buyers")
    ship = sinks.materialize(ship, lookups_folder, "order_shipping")
    stream = read_stream(spark, stream_folder, "sales_order", files_per_batch)
    return append_to(order_facts(stream, buyers, ship), sink, checkpoint)


def run_line_stream(
    spark: SparkSession,
    stream_folder: str,
    lookups_folder: str,
    products: DataFrame,
    staged_orders: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Store the line lookups, then start the line-fact stream; packed ids are stored as they are built."""
    keys, order_ids = line_lookups(products, staged_orders)
    keys = sinks.materialize(keys, lookups_folder, "line_products")
    stream = read_stream(spark, stream_folder, "sales_order_item", files_per_batch)
    return append_to(line_facts(stream, keys, order_ids), sink, checkpoint)
