"""Sinks and row-count laws (inputs made up for the tests)."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstar.operators import joins, keys
from shopstar.plans import model
from shopstar.sources import sinks
from tests.builders import shop


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_materialize_twice_leaves_one_equal_table(spark):
    target = tempfile.mkdtemp(prefix="shopstar-sink-")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, v string")
    first = rows_of(sinks.materialize(df, target, "t"))
    second = sinks.materialize(df, target, "t")
    assert rows_of(second) == first == rows_of(df)
    assert second.schema == df.schema


def test_republishing_leaves_visible_tables_equal(spark):
    staged = model.build_staging(spark, shop(spark))
    stars = model.build_star(staged)
    sink = tempfile.mkdtemp(prefix="shopstar-pub-")
    first = rows_of(sinks.publish(stars, sink))
    visible = {n: rows_of(sinks.read_published(spark, sink, n)) for n in stars}
    assert rows_of(sinks.publish(stars, sink)) == first
    assert {n: rows_of(sinks.read_published(spark, sink, n)) for n in stars} == visible


@pytest.mark.parametrize("sink", ["folder", "catalog:reports"])
def test_only_the_latest_copy_stays(spark, sink):
    if sink == "folder":
        sink = tempfile.mkdtemp(prefix="shopstar-pub-")
    else:
        spark.sql("CREATE DATABASE IF NOT EXISTS reports")
    for n in (5, 3, 4):
        one, two = spark.range(n).toDF("id"), spark.range(n * 2).toDF("id")
        written = sinks.publish({"one": one, "two": two}, sink, prefix="t_")
        assert dict(written.collect()) == {"t_one": n, "t_two": n * 2}
        assert rows_of(sinks.read_published(spark, sink, "t_one")) == rows_of(one)
        if sink.startswith("catalog:"):
            assert rows_of(spark.table("reports.t_two")) == rows_of(two)
            assert spark.table("reports.t_two_slots").count() == n * 2
        else:
            assert spark.read.parquet(f"{sink}/t_two").count() == n * 2
    sinks.publish({"one": spark.range(1).toDF("id")}, sink, prefix="t_")
    census = [tuple(r) for r in sinks.published_census(spark, sink, ["t_one", "t_two"]).collect()]
    assert census == [("t_one", 1, True), ("t_two", 0, False)]


def test_census_counts_the_tables_themselves(spark):
    sink = tempfile.mkdtemp(prefix="shopstar-pub-")
    sinks.publish({"one": spark.range(2).toDF("id"), "two": spark.range(2).toDF("id")}, sink)
    os.rename(f"{sink}/two", f"{sink}/moved")
    census = [tuple(r) for r in sinks.published_census(spark, sink, ["one", "two"]).collect()]
    assert census == [("one", 2, True), ("two", 0, False)]


def test_census_of_an_empty_sink(spark):
    sink = tempfile.mkdtemp(prefix="shopstar-empty-")
    got = [tuple(r) for r in sinks.published_census(spark, sink, ["a", "b"]).collect()]
    assert got == [("a", 0, False), ("b", 0, False)]


def test_existence_flag_and_parent_keys_keep_row_counts(spark):
    raw = shop(spark, fan_out=True)
    customers = raw["customer_entity"]
    flagged = joins.flag_exists(customers, raw["cminds_multiuseraccounts_subaccount"], "entity_id", "parent_customer_id", "m")
    assert flagged.count() == customers.count()
    keyed = keys.with_surrogate_key(model.build_staging(spark, raw)["stg_customers"], ["magento_customer_id"], "k")
    resolved = joins.with_parent_key(keyed, "magento_customer_id", "parent_magento_customer_id", "k", "pk")
    assert resolved.count() == keyed.count()
    assert resolved.where(F.col("pk").isNotNull()).count() == keyed.where(F.col("parent_magento_customer_id").isNotNull()).count()
