"""Column expressions used across extraction, staging and reports.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.contracts import DEFAULT_COLLATION

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
# Largest absolute value a decimal(12,2) column can hold is below this bound.
MONEY_LIMIT = 10**10


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and inner runs stay."""
    return F.btrim(_c(col), F.lit(" "))


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition is true, else ``default``."""
    if not rules:
        return F.lit(default)
    expr = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, label in rules[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def presence_flag(col: Column | str) -> Column:
    """'No' when the value is NULL, else 'Yes'; zero counts as present."""
    return F.when(_c(col).isNull(), F.lit("No")).otherwise(F.lit("Yes"))


def validity_flag(*amounts: Column | str) -> Column:
    """'Invalid' when any amount is NULL or below zero, else 'Valid'."""
    bad = None
    for a in amounts:
        cond = _c(a).isNull() | (_c(a) < 0)
        bad = cond if bad is None else (bad | cond)
    return F.when(bad, F.lit("Invalid")).otherwise(F.lit("Valid"))


_NUMBER_PREFIX = r"^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))"


def text_as_number(col: Column | str) -> Column:
    """Read a text value as the number written by its longest numeric prefix.

    Leading spaces are skipped; the prefix is an optional sign, digits, an
    optional point and digits.  Text without such a prefix reads as 0, and
    NULL stays NULL.
    """
    c = _c(col)
    prefix = F.regexp_extract(c, _NUMBER_PREFIX, 1)
    value = prefix.try_cast(T.DoubleType())
    return F.when(c.isNull(), F.lit(None).cast(T.DoubleType())).otherwise(F.coalesce(value, F.lit(0.0)))


def to_whole(col: Column | str, target: T.DataType = T.IntegerType()) -> Column:
    """Round to the nearest whole number, halves away from zero, then cast.

    Values outside the target integer range become NULL; the domain check
    reports them.
    """
    r = F.round(_c(col), 0)
    in_range = (r >= F.lit(INT_MIN)) & (r <= F.lit(INT_MAX))
    return F.when(in_range, r.try_cast(target))


def to_money(col: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero, as decimal(precision, scale).

    Values too large for the target precision become NULL; the domain check
    reports them.
    """
    return F.round(_c(col), scale).try_cast(T.DecimalType(precision, scale))


def decimal_text(col: Column | str) -> Column:
    """Plain decimal notation keeping the column's scale, e.g. '-0.5000'."""
    return _c(col).cast(T.StringType())


def whole_second(col: Column | str) -> Column:
    """Round a zone-less timestamp to whole seconds, half a second rounding up.

    The arithmetic stays on TIMESTAMP_NTZ, so the session time zone never
    takes part.
    """
    shifted = _c(col) + F.expr("INTERVAL '0.5' SECOND")
    secs = F.date_part(F.lit("SECOND"), shifted)
    frac_micros = ((secs - F.floor(secs)) * F.lit(1_000_000)).cast(T.LongType())
    return F.timestamp_add("MICROSECOND", -frac_micros, shifted)


def collated(col: Column | str, collation: str | None = DEFAULT_COLLATION) -> Column:
    """The column under a collation; ``None`` keeps byte order."""
    c = _c(col)
    return c if collation is None else F.collate(c, collation)


def equals_text(col: Column | str, literal: str, collation: str | None = DEFAULT_COLLATION) -> Column:
    """Text equality under a collation (case- and accent-insensitive by default)."""
    return collated(col, collation) == collated(F.lit(literal), collation)


def greatest_text(col: Column | str, collation: str | None = DEFAULT_COLLATION) -> Column:
    """Aggregate: greatest non-NULL text under the collation, ties by code points.

    Returns the raw value, never the collated one, so output schemas keep the
    plain string type.
    """
    c = _c(col)
    key = F.when(c.isNotNull(), F.struct(collated(c, collation).alias("k"), c.alias("v")))
    return F.max(key).getField("v")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast(T.LongType())
