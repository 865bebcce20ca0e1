"""What stays and what changes between refreshes: lasting surrogate keys, and changed raw rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.contracts import ALL_TABLES
from shopstar.operators.keys import with_surrogate_key
from shopstar.sources import sinks

#: Layer of the stored keys, which change together.
KEYS_LAYER = "surrogate_keys"


def refresh_keys(tables: Mapping[str, DataFrame], store: str, id_column: str = "entity_id") -> DataFrame:
    """Number new ids of each table on from its stored keys; (table_name, entity_id, surrogate_key, status).

    Known ids keep their key, and ids that are gone keep their row, so no key is ever used for
    another id. New ids follow the greatest stored key without gaps, in ascending order; the first
    refresh starts at 1. ``status`` compares with the stored keys: 'new', 'kept' or 'gone'. The keys
    of all tables in ``store`` change at once: a stop midway leaves the earlier ones complete.
    """
    spark = next(iter(tables.values())).sparkSession
    stored = set(sinks.published_names(spark, store, KEYS_LAYER))
    keys = {}
    for name, rows in tables.items():
        ids = rows.select(F.col(id_column).cast("long").alias("entity_id")).where("entity_id is not null").distinct()
        if f"{name}_keys" not in stored:
            keys[f"{name}_keys"] = with_surrogate_key(ids, ["entity_id"], "surrogate_key").select("entity_id", "surrogate_key", F.lit("new").alias("status"))
            continue
        known = sinks.read_published(spark, store, f"{name}_keys", KEYS_LAYER).select("entity_id", "surrogate_key")
        last = known.agg(F.max("surrogate_key")).first()[0] or 0
        fresh = with_surrogate_key(ids.join(known, "entity_id", "left_anti"), ["entity_id"], "surrogate_key")
        fresh = fresh.select("entity_id", (F.col("surrogate_key") + last).alias("surrogate_key"), F.lit("new").alias("status"))
        there = known.join(ids.withColumn("there", F.lit(True)), "entity_id", "left")
        there = there.select("entity_id", "surrogate_key", F.when(F.col("there"), "kept").otherwise("gone").alias("status"))
        keys[f"{name}_keys"] = there.unionByName(fresh)
    sinks.publish(keys, store, layer=KEYS_LAYER, keep_others=True)
    return read_keys(spark, store, list(tables))


def read_keys(spark: SparkSession, store: str, tables: list[str]) -> DataFrame:
    """The stored keys of ``tables``."""
    frames = [
        sinks.read_published(spark, store, f"{name}_keys", KEYS_LAYER).select(F.lit(name).alias("table_name"), "entity_id", "surrogate_key", "status")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, frames)


def table_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """(entity_id, change, column_name, old_value, new_value) between two copies of one table.

    Both copies are grouped by key in one shuffle. Repeated rows count once; of different rows
    with one key, the greatest is compared. NULL equals NULL only.
    """
    columns = [c for c in later.columns if c != key]
    row = F.struct(F.lit(True).alias("_there"), *[F.col(f"`{c}`") for c in columns])
    none = F.lit(None)
    old = earlier.select(F.col(key).alias("entity_id"), row.alias("old")).withColumn("new", F.when(F.lit(False), F.col("old")))
    new = later.select(F.col(key).alias("entity_id"), row.alias("new")).withColumn("old", F.when(F.lit(False), F.col("new")))
    both = old.unionByName(new).groupBy("entity_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))

    def change(kind: str, column=none, before=none, after=none):
        texts = {"column_name": column, "old_value": before, "new_value": after}
        return F.struct(F.lit(kind).alias("change"), *[value.cast("string").alias(name) for name, value in texts.items()])

    def differing(column: str):
        before, after = F.col("old").getField(column), F.col("new").getField(column)
        return F.when(~before.eqNullSafe(after), change("changed", F.lit(column), before, after))

    found = (
        F.when(F.col("old").isNull(), F.array(change("added")))
        .when(F.col("new").isNull(), F.array(change("removed")))
        .otherwise(F.array_compact(F.array(*[differing(c) for c in columns])))
    )
    return both.select("entity_id", F.explode(found).alias("found")).select("entity_id", "found.*")


def raw_changes(earlier: Mapping[str, DataFrame], later: Mapping[str, DataFrame]) -> DataFrame:
    """Rows added, rows removed and values changed between two copies of raw tables."""
    frames = [table_changes(earlier[name], df, ALL_TABLES[name].key).select(F.lit(name).alias("table_name"), "*") for name, df in later.items()]
    return reduce(DataFrame.unionByName, frames)
