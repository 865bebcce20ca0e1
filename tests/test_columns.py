"""Column functions on edge values (inputs made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopstar.functions import columns as fx


def one_column(spark, values, type_name, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_text_as_number(spark):
    got = one_column(
        spark,
        ["12.3400", "-0.5000", "  7abc", "abc", None, ".5", "+3.", "", "-", "1e5"],
        "string",
        fx.text_as_number,
    )
    assert got == [12.34, -0.5, 7.0, 0.0, None, 0.5, 3.0, 0.0, 0.0, 1.0]


def test_to_whole_rounds_half_away_from_zero(spark):
    got = one_column(spark, [Decimal("2.5"), Decimal("-2.5"), Decimal("2.4999"), None], "decimal(12,4)", fx.to_whole)
    assert got == [3, -3, 2, None]


def test_to_money(spark):
    got = one_column(
        spark, [Decimal("6.005"), Decimal("-2.345"), Decimal("10000000000.00")], "decimal(20,6)", fx.to_money
    )
    assert got == [Decimal("6.01"), Decimal("-2.35"), None]


def test_decimal_text(spark):
    got = one_column(spark, [Decimal("375.68"), Decimal("-0.5"), Decimal("0")], "decimal(20,4)", fx.decimal_text)
    assert got == ["375.6800", "-0.5000", "0.0000"]


def test_whole_second(spark):
    base = dt.datetime(2020, 2, 29, 23, 59, 59)
    values = [
        base.replace(microsecond=500000),
        base.replace(microsecond=499999),
        dt.datetime(1969, 12, 31, 23, 59, 59, 600000),
        None,
    ]
    got = one_column(spark, values, "timestamp_ntz", fx.whole_second)
    assert got == [dt.datetime(2020, 3, 1), base, dt.datetime(1970, 1, 1), None]


def test_trim_spaces_keeps_tabs(spark):
    got = one_column(spark, [" Wholesale ", "Trade\t", "Staff  Purchase", None], "string", fx.trim_spaces)
    assert got == ["Wholesale", "Trade\t", "Staff  Purchase", None]


def test_flags(spark):
    df = spark.createDataFrame([(None, 1.0), (0.0, 0.0), (-1.0, 2.0), (3.0, None)], "a double, b double")
    got = [
        tuple(r)
        for r in df.select(fx.presence_flag("a"), fx.validity_flag("a", "b")).collect()
    ]
    assert got == [("No", "Invalid"), ("Yes", "Valid"), ("Yes", "Invalid"), ("Yes", "Invalid")]


def test_greatest_text_ignores_case_and_accents(spark):
    df = spark.createDataFrame(
        [(1, "apple"), (1, "Zebra"), (2, "zebra"), (2, "Zebra"), (3, "Élan"), (3, "elan"), (4, None)],
        "id long, v string",
    )
    got = dict(df.groupBy("id").agg(fx.greatest_text("v").alias("m")).collect())
    assert got == {1: "Zebra", 2: "zebra", 3: "Élan", 4: None}


def test_equals_text(spark):
    got = one_column(spark, ["shipping", "SHIPPING", "Shipping", "billing", None], "string", lambda c: fx.equals_text(c, "shipping"))
    assert got == [True, True, True, False, None]
