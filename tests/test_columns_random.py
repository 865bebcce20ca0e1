"""Column conversions against Python computations on random values (values generated here)."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal


from shopstar.functions import columns as fx


def test_rounding_matches_decimal_half_up(spark):
    rng = random.Random(5)
    values = [Decimal(rng.randint(-10**9, 10**9)) / Decimal(10**rng.choice([0, 1, 2, 3, 4])) for _ in range(3000)]
    values = [v.quantize(Decimal("0.0001")) for v in values] + [Decimal("2.5000"), Decimal("-2.5000"), Decimal("0.0050")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(20,4)")
    got = df.select("v", fx.to_whole("v").alias("w"), fx.to_money("v").alias("m")).collect()
    for row in got:
        assert row["w"] == int(row["v"].quantize(Decimal("1"), rounding=ROUND_HALF_UP))
        assert row["m"] == row["v"].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_whole_second_matches_python(spark):
    rng = random.Random(6)
    start = dt.datetime(1960, 1, 1)
    values = [start + dt.timedelta(microseconds=rng.randint(0, 80 * 365 * 86400 * 10**6)) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v timestamp_ntz")
    for row in df.select("v", fx.whole_second("v").alias("r")).collect():
        v = row["v"]
        expected = v.replace(microsecond=0) + (dt.timedelta(seconds=1) if v.microsecond >= 500000 else dt.timedelta())
        assert row["r"] == expected


PREFIX = re.compile(r"^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))")


def test_numeric_prefix_matches_python(spark):
    rng = random.Random(7)
    alphabet = "0123456789 .+-eE,abc"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for row in df.select("v", fx.text_as_number("v").alias("n")).collect():
        v = row["v"]
        if v is None:
            assert row["n"] is None
            continue
        m = PREFIX.match(v)
        assert row["n"] == (float(m.group(1)) if m else 0.0), v
