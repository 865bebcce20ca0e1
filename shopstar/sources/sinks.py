"""Writing tables: materialization, and sets of tables that change together.

``materialize`` replaces one table and returns it as stored.

``publish`` replaces several tables at once, for consumers or as the raw layer.
Each table has two slots: the new copy goes to the slot that readers do not
use, and one small marker row per table, written last as a single file, turns
all readers to the new copies.  A stop or failure before that leaves the
earlier tables complete, and tables of different publications are never mixed.
The superseded copies are emptied right after the switch.  In a catalog
namespace every table is also a view of its plain name, which follows the
marker, so a BI tool finds it by name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.sources.readers import source_has


# Independent tables written at the same time: each write is its own Spark
# job, so small tables do not leave executors idle between jobs.
CONCURRENT_WRITES = 4

# Stored tables are read a few times at most, so small files are worth more than fast packing.
PACKED = {"compression": "zstd"}

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def run_concurrently(
    work: Callable[[_Item], _Result], items: Sequence[_Item], workers: int = CONCURRENT_WRITES
) -> list[_Result]:
    """``work`` applied to every item as concurrent Spark jobs; results in item order."""
    if workers <= 1 or len(items) <= 1:
        return [work(i) for i in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(work, items))


def _is_catalog(target: str) -> bool:
    return target.startswith("catalog:")


def _catalog_name(target: str, name: str) -> str:
    namespace = target[len("catalog:") :]
    return f"{namespace}.{name}" if namespace else name


def write_table(df: DataFrame, target: str, name: str, bucket_by: tuple[int, str] | None = None) -> None:
    """Write ``df`` as table ``name`` of ``target``, replacing an earlier one.

    ``bucket_by`` (buckets, column) stores a catalog table hash-bucketed and
    sorted on the column, so later joins on it between tables with the same
    bucket count need no shuffle.  Folder targets keep no bucket metadata and
    ignore it.
    """
    if _is_catalog(target):
        writer = df.write.mode("overwrite").format("parquet").options(**PACKED)
        if bucket_by is not None:
            writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
        writer.saveAsTable(_catalog_name(target, name))
    else:
        df.write.mode("overwrite").options(**PACKED).parquet(f"{target.rstrip('/')}/{name}")


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    if _is_catalog(target):
        return spark.table(_catalog_name(target, name))
    return spark.read.parquet(f"{target.rstrip('/')}/{name}")


def materialize(df: DataFrame, target: str, name: str, bucket_by: tuple[int, str] | None = None) -> DataFrame:
    """Store ``df`` as ``name`` in ``target`` (replacing it) and read it back.

    The stored table cuts the lineage: later steps read the written files, so
    a lost executor never forces the whole upstream plan to run again.
    """
    write_table(df, target, name, bucket_by)
    stored = read_table(df.sparkSession, target, name)
    # Keep column metadata (comments) and the exact declared types.
    return stored.select([F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in df.schema.fields])


#: Layer of the tables that consumers read, unless named otherwise.
CONSUMERS = "star"
MARKER_SCHEMA = "version long, table_name string, slot int, rows long"


def _marker(layer: str) -> str:
    return f"{layer}_publications"


def _current(spark: SparkSession, sink: str, layer: str) -> tuple[int, dict[str, tuple[int, int]]]:
    """The newest version of a layer (0: none), and slot and row count of each of its tables."""
    name = _marker(layer)
    if not source_has(spark, sink, name):
        return 0, {}
    markers = spark.table(_catalog_name(sink, name)) if _is_catalog(sink) else spark.read.schema(MARKER_SCHEMA).parquet(f"{sink.rstrip('/')}/{name}")
    newest = markers.agg(F.max("version")).first()[0]
    rows = markers.where(F.col("version") == F.lit(newest)).collect() if newest else []
    return newest or 0, {r["table_name"]: (r["slot"], r["rows"]) for r in rows}


def _slots(sink: str, name: str) -> str:
    return _catalog_name(sink, f"{name}_slots")


def _read_slot(spark: SparkSession, sink: str, name: str, slot: int) -> DataFrame:
    if _is_catalog(sink):
        return spark.table(_slots(sink, name)).where(F.col("slot") == slot).drop("slot")
    return spark.read.parquet(f"{sink.rstrip('/')}/{name}/slot={slot}")


def _write_slot(df: DataFrame, sink: str, name: str, slot: int, bucket_by: tuple[int, str] | None) -> None:
    if not _is_catalog(sink):
        df.write.mode("overwrite").options(**PACKED).parquet(f"{sink.rstrip('/')}/{name}/slot={slot}")
        return
    rows, table = df.withColumn("slot", F.lit(slot)), _slots(sink, name)
    if df.sparkSession.catalog.tableExists(table):
        _empty_slot(df.sparkSession, sink, name, slot)
        rows.write.mode("append").insertInto(table)
        return
    writer = rows.write.format("parquet").options(**PACKED).partitionBy("slot")
    if bucket_by is not None:
        writer = writer.bucketBy(*bucket_by).sortBy(bucket_by[1])
    writer.saveAsTable(table)


def _empty_slot(spark: SparkSession, sink: str, name: str, slot: int) -> None:
    if _is_catalog(sink):
        spark.sql(f"ALTER TABLE {_slots(sink, name)} DROP IF EXISTS PARTITION (slot = {slot})")
    else:
        # An empty table takes its place, as Spark writes it over the old files.
        none = spark.createDataFrame([], _read_slot(spark, sink, name, slot).schema)
        none.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{name}/slot={slot}")


def publish(
    tables: Mapping[str, DataFrame],
    sink: str,
    prefix: str = "",
    layer: str = CONSUMERS,
    keep_others: bool = False,
    bucket_by: Mapping[str, tuple[int, str]] | None = None,
) -> DataFrame:
    """Replace ``tables`` in ``sink`` together and return (table_name, rows).

    ``tables`` may read the copies that they replace.  Other tables of the
    layer leave it, unless ``keep_others`` is true.  ``bucket_by`` gives
    (buckets, column) of tables that a catalog namespace stores bucketed.
    Row counts are taken from the written files.
    """
    spark = next(iter(tables.values())).sparkSession
    version, before = _current(spark, sink, layer)

    def write(name: str) -> tuple[str, int, int]:
        full, slot = prefix + name, 1 - before.get(prefix + name, (1, 0))[0]
        _write_slot(tables[name], sink, full, slot, (bucket_by or {}).get(name))
        return full, slot, _read_slot(spark, sink, full, slot).count()

    written = run_concurrently(write, list(tables))
    kept = [(n, *at) for n, at in before.items() if keep_others and n not in {w[0] for w in written}]
    marker = spark.createDataFrame([(version + 1, *row) for row in [*written, *kept]], MARKER_SCHEMA).coalesce(1)
    if _is_catalog(sink):
        marker.write.format("parquet").mode("append").saveAsTable(_catalog_name(sink, _marker(layer)))
        for full, _, _ in written:
            _create_view(spark, sink, full, layer)
    else:
        marker.write.mode("append").parquet(f"{sink.rstrip('/')}/{_marker(layer)}")
    for full, (slot, _) in before.items():
        if (full, slot) not in {(n, at[0]) for n, *at in kept}:
            _empty_slot(spark, sink, full, slot)
    return spark.createDataFrame([(n, r) for n, _, r in written], "table_name string, rows bigint")


def _create_view(spark: SparkSession, sink: str, name: str, layer: str) -> None:
    """A view of the table's plain name that always shows the published copy."""
    columns = ", ".join(f"`{c}`" for c in spark.table(_slots(sink, name)).columns if c != "slot")
    marker = _catalog_name(sink, _marker(layer))
    newest = f"SELECT max_by(slot, version) FROM {marker} WHERE table_name = '{name}'"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {_catalog_name(sink, name)} AS SELECT {columns} FROM {_slots(sink, name)} WHERE slot = ({newest})")


def published_names(spark: SparkSession, sink: str, layer: str = CONSUMERS) -> list[str]:
    """Names of the tables that make up the newest publication of a layer."""
    return list(_current(spark, sink, layer)[1])


def read_published(spark: SparkSession, sink: str, name: str, layer: str = CONSUMERS) -> DataFrame:
    """The published copy of table ``name`` in ``sink``."""
    tables = _current(spark, sink, layer)[1]
    if name not in tables:
        raise FileNotFoundError(f"{name} has not been published to {sink}")
    return _read_slot(spark, sink, name, tables[name][0])


def published_census(spark: SparkSession, sink: str, names: list[str], layer: str = CONSUMERS) -> DataFrame:
    """(table_name, rows, ok) for each expected table, counted in its published copy.

    A table that was never published, or whose files are gone, gives 0 rows
    and ok false.
    """
    tables = _current(spark, sink, layer)[1]

    def count(name: str) -> tuple[str, int]:
        if name not in tables or not source_has(spark, sink, f"{name}_slots" if _is_catalog(sink) else f"{name}/slot={tables[name][0]}"):
            return name, 0
        return name, _read_slot(spark, sink, name, tables[name][0]).count()

    counts = spark.createDataFrame(run_concurrently(count, names), "table_name string, rows bigint")
    return counts.withColumn("ok", F.col("rows") > 0)
