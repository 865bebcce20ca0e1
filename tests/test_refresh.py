"""Refresh, publication, incremental and streaming behaviour on small built tables."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstar.contracts import RAW_TABLES
from shopstar.operators import joins
from shopstar.plans import incremental, model, refresh
from shopstar.plans.extract import conform
from shopstar.sources import sinks
from shopstar.streaming import facts
from tests.builders import T0, source


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def write_source(spark, folder, tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def small_source(spark, duplicate_order=False):
    """Source tables with every table present; values made up for the tests."""
    orders = [
        {"entity_id": o, "customer_id": c, "status": "complete", "subtotal": Decimal("10.005"),
         "grand_total": Decimal("12.5"), "total_qty_ordered": Decimal("2.5"), "shipping_address_id": o,
         "created_at": T0, "updated_at": T0 + dt.timedelta(days=d)}
        for o, c, d in [(1, 10, 0), (2, None, 1), (3, 20, 800), (4, 10, 900)]
    ]
    if duplicate_order:
        orders.append(dict(orders[0]))
    return {
        "customer_entity": source(spark, "customer_entity", [{"entity_id": 10, "group_id": 1, "created_at": T0}, {"entity_id": 20, "group_id": 1, "created_at": T0}]),
        "customer_group": source(spark, "customer_group", [{"customer_group_id": 1, "customer_group_code": "General"}]),
        "cminds_multiuseraccounts_subaccount": source(spark, "cminds_multiuseraccounts_subaccount", [{"entity_id": 1, "customer_id": 20, "parent_customer_id": 10}]),
        "sales_order": source(spark, "sales_order", orders),
        "sales_order_address": source(spark, "sales_order_address", [
            {"entity_id": o * 10 + k, "parent_id": o, "customer_address_id": 1, "address_type": t, "postcode": f"0{o}"}
            for o in (1, 2, 3, 4) for k, t in ((1, "billing"), (2, "shipping"))]),
        "sales_order_item": source(spark, "sales_order_item", [
            {"item_id": i, "order_id": o, "product_id": 5, "qty_ordered": Decimal("1.5"), "base_cost": Decimal("2")}
            for i, o in [(1, 1), (2, 1), (3, 3), (4, 4), (5, 99)]]),
        "catalog_product_entity": source(spark, "catalog_product_entity", [{"entity_id": 5, "type_id": "simple", "sku": "S5", "has_options": 0, "required_options": 0}]),
        "catalog_product_entity_varchar": source(spark, "catalog_product_entity_varchar", [{"value_id": 1, "attribute_id": 70, "store_id": 0, "entity_id": 5, "value": "Lamp"}]),
        "catalog_product_entity_decimal": source(spark, "catalog_product_entity_decimal", [{"value_id": 1, "attribute_id": 74, "store_id": 0, "entity_id": 5, "value": Decimal("9.995")}]),
        "catalog_product_super_link": source(spark, "catalog_product_super_link", []),
        "catalog_category_entity": source(spark, "catalog_category_entity", [{"entity_id": 1, "parent_id": 0, "path": "1", "level": 0}]),
        "catalog_category_product": source(spark, "catalog_category_product", [{"entity_id": 1, "category_id": 1, "product_id": 5}]),
    }


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="shopstar-test-")


def test_fail_mode_replaces_nothing(spark, folder):
    src = f"{folder}/source"
    write_source(spark, src, small_source(spark, duplicate_order=True))
    raw = f"{folder}/raw"
    refresh.refresh_raw(spark, src, raw, on_violation="report")
    before = rows_of(refresh.read_raw_table(spark, raw, "sales_order"))
    with pytest.raises(refresh.RawValidationError) as failure:
        refresh.refresh_raw(spark, src, raw, on_violation="fail")
    assert ("sales_order", "primary_key", "entity_id", 2) in failure.value.summary
    assert rows_of(refresh.read_raw_table(spark, raw, "sales_order")) == before


def test_report_mode_writes_rows_and_violations(spark, folder):
    src = f"{folder}/source"
    write_source(spark, src, small_source(spark, duplicate_order=True))
    counts = dict(refresh.refresh_raw(spark, src, f"{folder}/raw", prefix="r_", on_violation="report").collect())
    assert counts["r_sales_order"] == 5
    violations = refresh.read_raw_table(spark, f"{folder}/raw", "raw_violations", "r_")
    got = Counter((r["table_name"], r["rule"], r["column_name"]) for r in violations.collect())
    assert got[("sales_order", "primary_key", "entity_id")] == 2
    assert got[("sales_order_item", "foreign_key", "order_id")] == 1


def test_reruns_give_equal_tables(spark, folder):
    src = f"{folder}/source"
    write_source(spark, src, small_source(spark))
    raw = f"{folder}/raw"
    refresh.refresh_raw(spark, src, raw, on_violation="report")
    first = refresh.refresh_star(spark, raw, f"{folder}/a")
    second = refresh.refresh_star(spark, raw, f"{folder}/a")
    assert rows_of(first) == rows_of(second)
    for name in model.STAGING_TABLES + model.STAR_TABLES:
        a = sinks.read_table(spark, f"{folder}/a", name)
        assert a.count() == dict(first.collect())[name]


def test_failed_publication_leaves_the_last_one_visible(spark, folder):
    src = f"{folder}/source"
    write_source(spark, src, small_source(spark))
    raw = f"{folder}/raw"
    refresh.refresh_raw(spark, src, raw, on_violation="report")
    _, stars = refresh.build_and_store(spark, refresh.read_raw(spark, raw), f"{folder}/star")
    sink = f"{folder}/sink"
    refresh.publish_star(stars, sink)
    published = {n: rows_of(sinks.read_published(spark, sink, n)) for n in model.STAR_TABLES}
    broken = dict(stars)
    broken["fact_order_items"] = stars["fact_order_items"].withColumn(
        "qty_ordered", F.raise_error(F.lit("stopped during publication")).cast("int")
    )
    with pytest.raises(Exception):
        refresh.publish_star(broken, sink)
    for name in model.STAR_TABLES:
        assert rows_of(sinks.read_published(spark, sink, name)) == published[name]
    census = {r["table_name"]: (r["rows"], r["ok"]) for r in refresh.star_census(spark, sink).collect()}
    assert census["fact_orders"] == (4, True)


def test_stopped_refresh_keeps_the_whole_raw_layer(spark, folder):
    tables = small_source(spark)
    write_source(spark, f"{folder}/source", tables)
    raw = f"{folder}/raw"
    refresh.refresh_raw(spark, f"{folder}/source", raw, on_violation="report")
    before = {name: rows_of(df) for name, df in refresh.read_raw(spark, raw).items()}
    more = {name: df.union(df) for name, df in refresh.read_raw(spark, raw).items()}
    more["sales_order"] = more["sales_order"].withColumn("status", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        sinks.publish(more, raw, layer=refresh.raw_layer())
    assert {name: rows_of(df) for name, df in refresh.read_raw(spark, raw).items()} == before


def test_incremental_refresh_follows_a_full_one(spark, folder):
    tables = small_source(spark)
    write_source(spark, f"{folder}/source", tables)
    raw = f"{folder}/raw"
    refresh.refresh_raw(spark, f"{folder}/source", raw, on_violation="report")
    assert incremental.stored_mark(spark, raw) == T0 + dt.timedelta(days=900)
    later = tables["sales_order"].withColumn("status", F.when(F.col("entity_id") == 4, "closed").otherwise(F.col("status")))
    later.write.mode("overwrite").parquet(f"{folder}/source/sales_order.parquet")
    incremental.refresh_orders(spark, f"{folder}/source", raw)
    found = {r["entity_id"]: r["status"] for r in refresh.read_raw(spark, raw)["sales_order"].collect()}
    assert found == {1: "complete", 2: "complete", 3: "complete", 4: "closed"}


def test_incremental_refresh_equals_a_full_extract(spark, folder):
    src = f"{folder}/source"
    tables = small_source(spark)
    write_source(spark, src, tables)
    cutoff = T0 + dt.timedelta(days=500)
    raw = f"{folder}/raw"
    old = tables["sales_order"].where(F.col("updated_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    ids = old.select(F.col("entity_id").alias("__id"))
    copies = {"sales_order": conform(old, RAW_TABLES["sales_order"])}
    for name, key in (("sales_order_address", "parent_id"), ("sales_order_item", "order_id")):
        kept = tables[name].join(ids, F.col(key) == F.col("__id"), "left_semi")
        copies[name] = conform(kept, RAW_TABLES[name])
    sinks.publish(copies, raw, layer=refresh.raw_layer())
    merged = incremental.refresh_orders(spark, src, raw, since=cutoff)
    first = {name: rows_of(merged[name]) for name in incremental.ORDER_TABLES}
    for name in incremental.ORDER_TABLES:
        assert first[name] == rows_of(conform(tables[name], RAW_TABLES[name])), name
    again = incremental.refresh_orders(spark, src, raw, since=cutoff)
    for name in incremental.ORDER_TABLES:
        assert rows_of(again[name]) == first[name], name
    assert incremental.stored_mark(spark, raw) == T0 + dt.timedelta(days=900)


@pytest.mark.parametrize("most", [0, joins.SENT_WHOLE])
def test_id_sets_split_rows_by_membership(spark, monkeypatch, most):
    monkeypatch.setattr(joins, "SENT_WHOLE", most)
    keys = [None, None, -65, -64, -1, 0, 1, 63, 64, 64, 65, 2**62, -(2**63)]
    rows = spark.createDataFrame([(n, k) for n, k in enumerate(keys)], "n int, k long")
    ids = joins.id_set(spark.createDataFrame([(k,) for k in (None, -64, -1, 63, 63, 64, 2**62)], "k long"), "k")
    assert sorted(r["n"] for r in joins.where_in(rows, "k", ids).collect()) == [3, 4, 7, 8, 9, 11]
    assert sorted(r["n"] for r in joins.where_in(rows, "k", ids, inside=False).collect()) == [0, 1, 2, 5, 6, 10, 12]


def test_incremental_merge_leaves_rows_where_they_are(spark, folder):
    tables = small_source(spark)
    write_source(spark, f"{folder}/source", tables)
    previous = {name: conform(tables[name], RAW_TABLES[name]) for name in incremental.ORDER_TABLES}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables of any size
    try:
        merged = incremental.merge_orders(spark, f"{folder}/source", previous, T0 + dt.timedelta(days=500))
        for df in merged.values():
            assert "Exchange hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_order_stream_restarts_without_loss_or_duplicates(spark, folder):
    tables = small_source(spark)
    raw = {n: conform(df, RAW_TABLES[n]) for n, df in tables.items()}
    staged = model.build_staging(spark, raw)
    stars = model.build_star(staged)
    incoming, sink, ckpt = f"{folder}/in", f"{folder}/fact", f"{folder}/ckpt"
    orders = tables["sales_order"]
    first, rest = orders.where(F.col("entity_id") <= 2), orders.where(F.col("entity_id") > 2)

    def run():
        query = facts.run_order_stream(
            spark, incoming, f"{folder}/lookups", staged["stg_customers"], stars["dim_customers"],
            raw["sales_order_address"], sink, ckpt,
        )
        query.awaitTermination()

    first.coalesce(1).write.mode("append").parquet(incoming)
    run()
    rest.coalesce(1).write.mode("append").parquet(incoming)
    run()
    run()
    assert rows_of(spark.read.parquet(sink)) == rows_of(stars["fact_orders"])


def test_line_stream_matches_the_batch_fact(spark, folder):
    tables = small_source(spark)
    raw = {n: conform(df, RAW_TABLES[n]) for n, df in tables.items()}
    staged = model.build_staging(spark, raw)
    stars = model.build_star(staged)
    incoming = f"{folder}/in"
    tables["sales_order_item"].coalesce(1).write.mode("append").parquet(incoming)
    query = facts.run_line_stream(
        spark, incoming, f"{folder}/lookups", stars["dim_products"], staged["stg_orders"], f"{folder}/fact", f"{folder}/ckpt"
    )
    query.awaitTermination()
    assert rows_of(spark.read.parquet(f"{folder}/fact")) == rows_of(stars["fact_order_items"])


def test_failed_refresh_keeps_the_published_tables(spark, folder):
    clean, dirty = f"{folder}/clean", f"{folder}/dirty"
    write_source(spark, clean, small_source(spark))
    write_source(spark, dirty, small_source(spark, duplicate_order=True))
    sink = f"{folder}/sink"
    dirs = dict(raw=f"{folder}/raw", target=f"{folder}/star", sink=sink)
    refresh.refresh_all(spark, clean, on_violation="report", **dirs)
    before = {n: rows_of(sinks.read_published(spark, sink, n)) for n in model.STAR_TABLES}
    with pytest.raises(refresh.RawValidationError):
        refresh.refresh_all(spark, dirty, on_violation="fail", **dirs)
    assert {n: rows_of(sinks.read_published(spark, sink, n)) for n in model.STAR_TABLES} == before
    census = {r["table_name"]: r["ok"] for r in refresh.star_census(spark, sink).collect()}
    assert all(census.values()) and len(census) == 6
