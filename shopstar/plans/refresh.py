"""Refreshing the raw layer, the reporting model and its publication.

``refresh_raw`` validates every source table before it replaces any raw
table: under ``on_violation='fail'`` a violation stops the job with nothing
written; under ``'report'`` every row is written and the violations are
stored next to the raw tables.  ``refresh_star`` rebuilds staging, then
dimensions, then facts and bridge, storing each table before the next step
reads it.  ``publish_star`` hands the six reporting tables to consumers in
one commit, and ``refresh_all`` runs the three in order.

The raw tables replace the earlier ones together, as the reporting tables do.
Every table is overwritten, never appended, so reruns over unchanged
sources give equal tables, surrogate keys included.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.contracts import (
    ALL_TABLES,
    DEFAULT_ATTRIBUTES,
    DEFAULT_COLLATION,
    OPTIONAL_TABLES,
    RAW_TABLES,
    AttributeIds,
    TableContract,
)
from shopstar.plans import model, validation
from shopstar.plans.extract import conform, present_tables
from shopstar.session import new_run_dir
from shopstar.sources import database, sinks
from shopstar.sources.database import Database
from shopstar.sources.readers import read_source

VIOLATIONS_TABLE = "raw_violations"
#: One row: the latest change of an order that the raw copy holds.
MARK_TABLE = "order_refresh_mark"

# Order tables and the column holding their order id: bucketing all three on
# it lets order, address and line joins run without a shuffle.
ORDER_ID_COLUMNS = {"sales_order": "entity_id", "sales_order_address": "parent_id", "sales_order_item": "order_id"}
ON_VIOLATION = ("fail", "report")


class RawValidationError(RuntimeError):
    """Raised when source rows break a raw-layer rule under on_violation='fail'."""

    def __init__(self, summary: list[tuple[str, str, str, int]]):
        self.summary = summary
        lines = ", ".join(f"{t}.{c} {r}: {n}" for t, r, c, n in summary[:20])
        if len(summary) > 20:
            lines += f", and {len(summary) - 20} more"
        super().__init__(f"source rows break raw-layer rules; nothing was replaced ({lines})")


def _check_mode(on_violation: str) -> None:
    if on_violation not in ON_VIOLATION:
        raise ValueError(f"on_violation must be one of {ON_VIOLATION}, not {on_violation!r}")


def _fail_if_any(violations: DataFrame) -> None:
    if violations.isEmpty():
        return
    summary = [
        (r["table_name"], r["rule"], r["column_name"], r["rows"])
        for r in validation.summarize(violations).orderBy("table_name", "rule", "column_name").collect()
    ]
    raise RawValidationError(summary)


def snapshot(
    source_df: DataFrame,
    contract: TableContract,
    target: str,
    prefix: str = "",
    on_violation: str = "fail",
    parents: Mapping[str, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate one scanned source table, then store it in its raw schema.

    Returns the stored table (columns carry their declared comments) and its
    violations in the quarantine layout.  References are checked against
    ``parents`` where given.  Under 'fail' a violation raises and nothing is
    written.
    """
    _check_mode(on_violation)
    tables = {contract.name: source_df, **dict(parents or {})}
    violations = validation.quarantine(tables, [contract.name])
    if on_violation == "fail":
        _fail_if_any(violations)
    violations = sinks.materialize(violations, target, f"{prefix}{contract.name}_violations")
    stored = sinks.materialize(conform(source_df, contract), target, prefix + contract.name)
    return stored, violations


def raw_layer(prefix: str = "") -> str:
    """Name of the set of raw tables that change together."""
    return f"{prefix}raw"


def refresh_raw(
    spark: SparkSession,
    source: str | Database,
    target: str,
    prefix: str = "",
    on_violation: str = "fail",
    land: bool | None = None,
    order_buckets: int | None = None,
    optional: bool = True,
) -> DataFrame:
    """Copy the source tables into typed raw tables; (table_name, rows).

    The twelve core tables are always copied; saved addresses, the attribute
    dictionary, options, option labels, integer product values and category
    text values are copied when the source holds them and ``optional`` is true.  Validation of keys,
    references, required columns and domains comes first.  Under 'report'
    the violation rows are written as ``<prefix>raw_violations`` beside the
    raw tables.  All tables replace the earlier ones at once, so a stop or
    failure leaves the earlier raw layer complete.

    With ``land`` (the default for databases) each source table is read
    once into a landing copy under the shared folder, and validation and
    conversion both read that copy, so they see the same moment of a live
    database.

    With ``order_buckets`` and a catalog target, the three order tables are
    stored bucketed on the order id in that many buckets.
    """
    _check_mode(on_violation)
    live = isinstance(source, Database) or source.startswith("jdbc:")
    tables = validation.read_sources(spark, source, present_tables(spark, source) if optional else list(RAW_TABLES))
    if live if land is None else land:
        landing = new_run_dir(spark, "landing")
        tables = {name: sinks.materialize(df, landing, name) for name, df in tables.items()}
    # Taken before the orders are copied: one that changes meanwhile comes again with the next increment.
    mark = tables["sales_order"].agg(F.max("updated_at").alias("mark")).first()["mark"]
    violations = validation.quarantine(tables)
    if on_violation == "fail":
        _fail_if_any(violations)

    copies = {name: conform(df, ALL_TABLES[name]) for name, df in tables.items()}
    copies[MARK_TABLE] = spark.createDataFrame([(mark,)], "mark timestamp_ntz")
    if on_violation == "report":
        copies[VIOLATIONS_TABLE] = violations
    buckets = {name: (order_buckets, column) for name, column in ORDER_ID_COLUMNS.items()} if order_buckets else {}
    written = sinks.publish(copies, target, prefix, raw_layer(prefix), bucket_by=buckets)
    return written.where(F.col("table_name").isin([prefix + name for name in tables]))


def refresh_from_database(spark: SparkSession, source: Database, target: str, prefix: str = "", on_violation: str = "fail") -> DataFrame:
    """Copy a live database into raw tables: rows, smallest and largest first column of each.

    Large tables are read in ``source.ranges`` key ranges at once. A refused
    sign-in, a lost connection or an unreadable table stops the job, and the
    earlier raw tables stay.
    """
    refresh_raw(spark, source, target, prefix, on_violation)
    found = None
    for name, df in read_raw(spark, target, prefix).items():
        key = F.col(ALL_TABLES[name].key).cast("long")
        one = df.agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("first_id"), F.max(key).alias("last_id"))
        one = one.select(F.lit(prefix + name).alias("table_name"), "*")
        found = one if found is None else found.union(one)
    return found


def read_raw_table(spark: SparkSession, raw: str, name: str, prefix: str = "") -> DataFrame:
    """One table of the raw layer, or ``raw_violations``."""
    return sinks.read_published(spark, raw, prefix + name, raw_layer(prefix))


def read_raw(spark: SparkSession, raw: str, prefix: str = "") -> dict[str, DataFrame]:
    """The raw tables of the last refresh, by source name (optional ones when present)."""
    there = sinks.published_names(spark, raw, raw_layer(prefix))
    names = list(RAW_TABLES) + [name for name in OPTIONAL_TABLES if prefix + name in there]
    return {name: read_raw_table(spark, raw, name, prefix) for name in names}


def build_and_store(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    target: str,
    prefix: str = "",
    attributes: AttributeIds = DEFAULT_ATTRIBUTES,
    collation: str | None = DEFAULT_COLLATION,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Build and store the 13 staging and reporting tables in dependency order."""

    def store(batch: dict[str, DataFrame]) -> dict[str, DataFrame]:
        names = list(batch)
        stored = sinks.run_concurrently(lambda n: sinks.materialize(batch[n], target, prefix + n), names)
        return dict(zip(names, stored))

    staged = model.build_staging(spark, raw_tables, attributes, collation, store=store)
    stars = model.build_star(staged, store=store)
    return staged, stars


def _counts(spark: SparkSession, tables: Mapping[str, DataFrame], prefix: str) -> DataFrame:
    rows = [(prefix + name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def refresh_star(
    spark: SparkSession,
    raw: str,
    target: str,
    prefix: str = "",
    attributes: AttributeIds = DEFAULT_ATTRIBUTES,
    collation: str | None = DEFAULT_COLLATION,
    raw_prefix: str | None = None,
) -> DataFrame:
    """Rebuild staging and star from the raw tables; (table_name, rows) per written table."""
    raw_tables = read_raw(spark, raw, prefix if raw_prefix is None else raw_prefix)
    staged, stars = build_and_store(spark, raw_tables, target, prefix, attributes, collation)
    return _counts(spark, {**staged, **stars}, prefix)


def star_layer(prefix: str = "") -> str:
    """Name of the set of reporting tables that change together."""
    return prefix + sinks.CONSUMERS


def publish_to_database(stars: Mapping[str, DataFrame], sink: Database, prefix: str = "") -> DataFrame:
    """Publish exactly the six reporting tables to a database; what a reader finds there by name."""
    spark = next(iter(stars.values())).sparkSession
    database.publish({n: stars[n] for n in model.STAR_TABLES}, sink, prefix)
    return database.filled_columns(spark, sink, [prefix + n for n in model.STAR_TABLES])


def publish_star(stars: Mapping[str, DataFrame], sink: str, prefix: str = "") -> DataFrame:
    """Publish exactly the six reporting tables, together; (table_name, rows)."""
    missing = [n for n in model.STAR_TABLES if n not in stars]
    if missing:
        raise ValueError(f"cannot publish an incomplete star; missing {missing}")
    return sinks.publish({n: stars[n] for n in model.STAR_TABLES}, sink, prefix, star_layer(prefix))


def refresh_all(
    spark: SparkSession,
    source: str,
    raw: str,
    target: str,
    sink: str,
    prefix: str = "",
    on_violation: str = "fail",
    attributes: AttributeIds = DEFAULT_ATTRIBUTES,
    collation: str | None = DEFAULT_COLLATION,
    optional: bool = True,
) -> DataFrame:
    """Copy and validate the source, rebuild staging and star, then publish.

    A failure or stop before the final commit leaves the last published
    tables visible and unchanged; rerunning gives the tables of an
    uninterrupted run.  Returns (table_name, rows, ok) of the publication.
    """
    refresh_raw(spark, source, raw, prefix, on_violation, optional=optional)
    _, stars = build_and_store(spark, read_raw(spark, raw, prefix), target, prefix, attributes, collation)
    published = publish_star(stars, sink, prefix)
    return published.select("table_name", "rows", (F.col("rows") > 0).alias("ok"))


def star_census(spark: SparkSession, sink: str, prefix: str = "") -> DataFrame:
    """(table_name, rows, ok) of the six reporting tables as published in ``sink``."""
    return sinks.published_census(spark, sink, [prefix + n for n in model.STAR_TABLES], star_layer(prefix))


def read_source_table(spark: SparkSession, source: str, table: str, columns: list[str]) -> DataFrame:
    """A full scan of chosen columns of one source table, read-only."""
    return read_source(spark, source, table, columns)
