"""Sales reports on small tables made up for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans import reports
from tests.builders import source
from tests.support import data_dir

JAN, FEB, APR = (dt.datetime(2024, month, 31 if month == 1 else 5, 10) for month in (1, 2, 4))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def lines(spark, *values, repeat=1):
    """Order lines from (item, order, product, quantity, cost, parent line), each ``repeat`` times."""
    names = ["item_id", "order_id", "product_id", "qty_ordered", "base_cost", "parent_item_id"]
    decimal = lambda name, v: D(v) if name in ("qty_ordered", "base_cost") and v is not None else v
    return source(spark, "sales_order_item", [{n: decimal(n, v) for n, v in zip(names, line)} for line in values * repeat])


def prices(spark, **by_item):
    return spark.createDataFrame([(int(i[1:]), None if p is None else D(p)) for i, p in by_item.items()], "item_id long, base_price decimal(20,4)")


BASKETS = [(1, 1, 7), (2, 1, 8), (3, 1, 7), (4, 2, 7), (5, 2, 9), (6, 3, 8), (7, 3, 7), (8, 4, None), (9, 4, 5, None, None, 8), (10, 5, 6)]


def tree(spark):
    """Categories 1 > 2 > 3 and 1 > 4, a cycle of 5 and 6 with 7 below it, and 8 above itself."""
    parents = [(1, 0), (2, 1), (3, 2), (4, 1), (5, 6), (6, 5), (7, 5), (8, 8)]
    return source(spark, "catalog_category_entity", [{"entity_id": c, "parent_id": p} for c, p in parents])


def names(spark):
    values = [(42, 1, "Shop"), (42, 2, "lamps"), (42, 2, "Lámps "), (42, 2, None), (43, 3, "other"), (42, 7, "Lost"), (42, 99, "unknown")]
    return source(spark, "catalog_category_entity_varchar", [dict(zip(("attribute_id", "entity_id", "value"), v)) for v in values])


def test_category_names(spark):
    found = rows(reports.category_names(tree(spark), names(spark)))
    lamps = next(r[1] for r in found if r[0] == 2)
    assert lamps == "Lámps "
    assert found == [
        (1, "Shop", "Shop"), (2, lamps, f"Shop > {lamps}"), (3, None, f"Shop > {lamps} > 3"), (4, None, "Shop > 4"),
        (5, None, None), (6, None, None), (7, "Lost", None), (8, None, None),
    ]


def test_sums_agree_over_whole_tables(spark):
    folder = data_dir("odd")
    items = jobs.ex.read_source(spark, folder, "sales_order_item", ["item_id"]).distinct().count()
    assert jobs.revenue_by_product_month(spark, folder).agg(F.sum("lines")).first()[0] == items
    buyers = jobs.ex.read_source(spark, folder, "sales_order", ["customer_id"]).where("customer_id is not null").distinct().count()
    assert jobs.customer_cohorts(spark, folder).where("months_later = 0 and share = 1").agg(F.sum("cohort_size")).first()[0] == buyers
