"""Bucketed raw order tables in a catalog namespace (rows made up for the test)."""

import tempfile
from collections import Counter

from shopstar.plans import refresh, staging
from tests.test_refresh import small_source, write_source


def test_bucketed_order_tables_join_without_a_shuffle(spark):
    folder = tempfile.mkdtemp(prefix="shopstar-bucket-")
    write_source(spark, f"{folder}/source", small_source(spark))
    target = "catalog:default"
    refresh.refresh_raw(spark, f"{folder}/source", target, prefix="bk_", on_violation="report", order_buckets=4)
    plain = f"{folder}/raw"
    refresh.refresh_raw(spark, f"{folder}/source", plain, on_violation="report")
    bucketed = refresh.read_raw(spark, target, "bk_")
    unbucketed = refresh.read_raw(spark, plain)

    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = staging.with_shipping_address(bucketed["sales_order"], bucketed["sales_order_address"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
        expected = staging.with_shipping_address(unbucketed["sales_order"], unbucketed["sales_order_address"])
        assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, expected.collect()))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
