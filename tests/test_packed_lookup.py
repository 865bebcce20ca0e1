"""Looking values up in packed ids gives the rows of a plain join, and leaves the table where it is."""

import pytest

from shopstar.operators import joins
from shopstar.plans import staging


def packed(rows, values):
    return joins.lookup_packed(rows, "id", joins.packed_values(values, "id", "kind"), "kind")


@pytest.mark.parametrize("sent", [1 << 22, 0])
def test_rows_are_those_of_a_plain_join(spark, monkeypatch, sent):
    monkeypatch.setattr(joins, "VALUES_SENT_WHOLE", sent)
    rows = spark.createDataFrame([(i, str(i)) for i in [-65, -1, 0, 5, 5, 63, 64, 900, None]], "id long, name string")
    values = [(-65, "a"), (-1, None), (0, "a"), (0, "a"), (5, "a"), (5, "b"), (5, "b"), (64, "b"), (128, "c"), (None, "a")]
    values = spark.createDataFrame(values, "id long, kind string")
    expected = joins.lookup(rows, values, "id", "id", ["kind"])
    assert sorted(map(str, packed(rows, values).collect())) == sorted(map(str, expected.collect()))


def test_orders_are_shuffled_for_their_addresses_only(spark):
    orders = "entity_id long, customer_id long, status string, created_at timestamp_ntz, updated_at timestamp_ntz, total_qty_ordered int, subtotal decimal(12,2), shipping_amount decimal(12,2), shipping_tax_amount decimal(12,2), discount_amount decimal(12,2), coupon_code string, grand_total string"
    addresses = "entity_id long, parent_id long, address_type string, region string, city string, postcode string"
    buyers = spark.createDataFrame([(1, "Master")], "magento_customer_id long, account_type string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        staged = staging.stg_orders(spark.createDataFrame([], orders).repartition(2), buyers, spark.createDataFrame([], addresses).repartition(2))
        plan = staged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("Exchange hashpartitioning") <= 2
