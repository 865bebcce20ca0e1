"""Customers over time, on rows made up for the tests and on whole tables."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans import customers
from tests.builders import source
from tests.support import data_dir


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def orders(spark, *rows):
    return spark.createDataFrame(list(rows), "customer_id long, created_at timestamp_ntz, subtotal decimal(12,4)")


def test_account_type_history(spark):
    people = source(spark, "customer_entity", [{"entity_id": i} for i in (1, 2, 3, 4, 5, 5)])
    links = spark.createDataFrame(
        # 2 is a master from day 10 and a subaccount from day 20; 3 has always been a subaccount; 4 turns both at once.
        [(2, 9, day(20)), (8, 2, day(10)), (8, 2, day(15)), (3, 9, None), (3, 9, day(5)), (9, 3, None), (4, 9, day(7)), (8, 4, day(7))] * 2,
        "customer_id long, parent_customer_id long, created_at timestamp_ntz",
    )
    placed = orders(
        spark, (2, day(9), D("1.0050")), (2, day(10), D("2")), (2, day(19), None), (2, day(20), None), (3, day(1), D("4")), (5, day(3), D("0.0025")),
        (5, day(4), D("0.0025")), (None, day(3), D("9")), (77, day(3), D("9")),
    )
    found = {tuple(r) for r in customers.account_type_history(people, links, placed).collect()}
    assert found == {
        (1, "Standalone", None, None, 0, None),
        (2, "Standalone", None, day(10), 1, D("1.01")),
        (2, "Master", day(10), day(20), 2, D("2.00")),
        (2, "Subaccount", day(20), None, 1, None),
        (3, "Subaccount", None, None, 1, D("4.00")),
        (4, "Standalone", None, day(7), 0, None),
        (4, "Subaccount", day(7), None, 0, None),
        (5, "Standalone", None, None, 2, D("0.01")),
    }


def test_reordering_without_an_earlier_period(spark):
    placed = orders(spark, (1, day(0), None), (1, day(95), None), (2, day(5), None), (3, day(6), None), (None, day(95), None))
    found = {tuple(r) for r in customers.reorder_probability(placed).collect()}
    assert found == {(1, 1, True, 0.5), (2, 1, False, 0.5)}
    assert customers.reorder_probability(placed.where("false")).count() == 0


def rank_quality(rows, score):
    """Share of (reordered, not reordered) pairs that ``score`` puts in the right order; ties count half."""
    yes, no = ([r[score] for r in rows if r["reordered"] == kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_reorder_probability_ranks_and_fits(spark):
    table = jobs.ex.read_source(spark, data_dir("sf0.1"), "sales_order", ["customer_id", "created_at"])
    rows = customers.reorder_probability(table).collect()
    sample = sorted(rows, key=lambda r: hash((r["customer_id"], 7)))[:3000]
    assert rank_quality(sample, "probability") >= rank_quality(sample, "past_orders") - 0.03
    share = sum(r["reordered"] for r in rows) / len(rows)
    assert sum(r["probability"] for r in rows) / len(rows) == pytest.approx(share, abs=0.05)

    # Later orders, the latest aside, play no part.
    latest = table.agg(F.max("created_at")).first()[0]
    fewer = table.where((F.col("created_at") <= F.lit(latest - dt.timedelta(days=90))) | (F.col("created_at") == F.lit(latest)))
    again = {r["customer_id"]: r["probability"] for r in customers.reorder_probability(fewer.repartition(5)).collect()}
    assert again == pytest.approx({r["customer_id"]: r["probability"] for r in rows}, abs=0.01)
