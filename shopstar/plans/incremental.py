"""Incremental refresh of the raw order tables.

Instead of copying all orders again, only source orders changed since the
high-water mark (``updated_at`` at or after it) are read — the filter is
pushed into the Parquet scan — and upserted by id into the raw copy.  An
order's addresses and lines follow it: for orders kept from the previous
copy the raw rows stay; everything else (rows of changed orders, and rows
whose order is not in the copy at all) is taken from the source.  The merge
is keyed, so running it again with the same mark changes nothing.

The mark is stored with the raw tables as a one-row table; a caller may
also pass it explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.contracts import RAW_TABLES
from shopstar.operators.joins import id_set, where_in
from shopstar.plans.extract import conform
from shopstar.plans.refresh import MARK_TABLE, raw_layer, read_raw_table
from shopstar.sources import sinks
from shopstar.sources.readers import read_source

ORDER_TABLES = ("sales_order", "sales_order_address", "sales_order_item")


def stored_mark(spark: SparkSession, raw: str, prefix: str = "") -> dt.datetime | None:
    """The high-water mark kept with the raw tables, if any."""
    if prefix + MARK_TABLE not in sinks.published_names(spark, raw, raw_layer(prefix)):
        return None
    return read_raw_table(spark, raw, MARK_TABLE, prefix).first()["mark"]


def _order_key(table: str) -> str:
    return {"sales_order": "entity_id", "sales_order_address": "parent_id", "sales_order_item": "order_id"}[table]


def merge_orders(
    spark: SparkSession,
    source: str,
    previous: dict[str, DataFrame],
    since: dt.datetime | None,
) -> dict[str, DataFrame]:
    """Merged raw order tables: the previous copy with changed orders upserted (all, without a mark)."""
    changed = read_source(spark, source, "sales_order")
    if since is not None:
        changed = changed.where(F.col("updated_at") >= F.lit(since.isoformat(sep=" ")).cast(T.TimestampNTZType()))
    changed_ids = id_set(changed, "entity_id")
    kept = where_in(previous["sales_order"], "entity_id", changed_ids, inside=False)
    kept_ids = id_set(kept, "entity_id")
    merged = {"sales_order": kept.unionByName(conform(changed, RAW_TABLES["sales_order"]))}
    for table in ORDER_TABLES[1:]:
        key = _order_key(table)
        fresh = where_in(read_source(spark, source, table), key, kept_ids, inside=False)
        merged[table] = where_in(previous[table], key, kept_ids).unionByName(conform(fresh, RAW_TABLES[table]))
    return merged


def refresh_orders(
    spark: SparkSession,
    source: str,
    raw: str,
    prefix: str = "",
    since: dt.datetime | None = None,
) -> dict[str, DataFrame]:
    """Upsert changed source orders, with their addresses and lines, into the raw copy.

    ``since`` defaults to the stored mark; without one all orders are copied.
    The merged tables and the new mark, the greatest source ``updated_at``
    seen, replace the earlier ones together; the other raw tables stay as
    they are.  Returns the stored merged tables.
    """
    mark = since or stored_mark(spark, raw, prefix)
    # Taken before the orders are read: one that changes meanwhile comes again with the next run.
    newest = read_source(spark, source, "sales_order", ["updated_at"]).agg(F.max("updated_at")).first()[0]
    previous = {t: read_raw_table(spark, raw, t, prefix) for t in ORDER_TABLES}
    merged = merge_orders(spark, source, previous, mark)
    marks = [m for m in (mark, newest) if m is not None]
    merged[MARK_TABLE] = spark.createDataFrame([(max(marks, default=None),)], "mark timestamp_ntz")
    sinks.publish(merged, raw, prefix, raw_layer(prefix), keep_others=True)
    return {t: read_raw_table(spark, raw, t, prefix) for t in ORDER_TABLES}
