"""Typed extraction of the shop's source tables into the raw layer.

Each source table is read with only its extracted columns (the privacy
boundary: names, e-mails, birth dates, streets and phones are never read)
and converted to the raw types of its contract:

* quantities to whole numbers, halves away from zero;
* amounts and attribute values to decimal(12,2), halves away from zero;
* the grand total to plain decimal text with the source's four decimals;
* timestamps to whole seconds, half a second rounding up, zone-less.

No row is filtered or de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.contracts import ALL_TABLES, OPTIONAL_TABLES, RAW_TABLES, Column, TableContract
from shopstar.functions.columns import decimal_text, to_money, to_whole, whole_second
from shopstar.sources.readers import read_source, source_has


def convert(col: Column) -> SparkColumn:
    """Expression converting one source column to its raw type."""
    c = F.col(col.name)
    src, raw = col.source_type, col.raw_type
    if isinstance(raw, T.TimestampNTZType):
        out = whole_second(c)
    elif isinstance(raw, T.IntegerType) and isinstance(src, T.DecimalType):
        out = to_whole(c)
    elif isinstance(raw, T.DecimalType) and isinstance(src, T.DecimalType):
        out = to_money(c, raw.precision, raw.scale)
    elif isinstance(raw, T.StringType) and isinstance(src, T.DecimalType):
        out = decimal_text(c)
    else:
        out = c.cast(raw)
    meta = {"comment": col.comment} if col.comment else {}
    return out.alias(col.name, metadata=meta)


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the raw columns of ``contract`` from ``df``, converted to the raw types."""
    return df.select([convert(c) for c in contract.raw_columns])


def keep_allowed(df: DataFrame, allowed: list[str]) -> DataFrame:
    """Only the allowed columns, in list order, unchanged: no masking, no hashing."""
    return df.select(*allowed)


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{output name: input column}``."""
    return df.select([F.col(src).alias(out) for out, src in mapping.items()])


def read_extracted_columns(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Scan of the columns the raw table copies, with their source types."""
    contract = ALL_TABLES[table]
    return read_source(spark, source, table, [c.name for c in contract.raw_columns])


def extract(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Raw copy of one source table: its contract's columns and types."""
    return conform(read_extracted_columns(spark, source, table), ALL_TABLES[table])


def present_tables(spark: SparkSession, source: str) -> list[str]:
    """The twelve core tables, then each optional table the source holds."""
    return list(RAW_TABLES) + [t for t in OPTIONAL_TABLES if source_has(spark, source, t)]


def extract_all(spark: SparkSession, source: str, optional: bool = True) -> dict[str, DataFrame]:
    """Raw copies of the core source tables and, with ``optional``, of the others present, as lazy DataFrames."""
    names = present_tables(spark, source) if optional else list(RAW_TABLES)
    return {name: extract(spark, source, name) for name in names}
