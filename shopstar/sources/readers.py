"""Reading source tables.

A source is one of

* a folder, holding one Parquet table per name, either as ``<name>.parquet``
  or as a directory ``<name>``;
* ``catalog:<namespace>``, a namespace of the session catalog;
* a ``Database`` (address, user, password, key ranges), or just its JDBC
  address (``jdbc:...``).

Only the requested columns are read, with the declared source types, so the
scan prunes every other column and never touches the source for writing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.contracts import ALL_TABLES
from shopstar.sources.database import Database, table_names
from shopstar.sources.database import read as read_database


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(spark: SparkSession, source: str, table: str) -> str:
    """Location of ``table`` in a folder source."""
    base = source.rstrip("/")
    single = f"{base}/{table}.parquet"
    return single if _path_exists(spark, single) else f"{base}/{table}"


def source_has(spark: SparkSession, source: str | Database, table: str) -> bool:
    """Whether ``source`` holds ``table``; a database that cannot be reached raises."""
    if isinstance(source, Database):
        return table in table_names(spark, source)
    if source.startswith("jdbc:"):
        return source_has(spark, Database(source), table)
    if source.startswith("catalog:"):
        namespace = source[len("catalog:") :]
        return spark.catalog.tableExists(f"{namespace}.{table}" if namespace else table)
    base = source.rstrip("/")
    return _path_exists(spark, f"{base}/{table}.parquet") or _path_exists(spark, f"{base}/{table}")


def read_source(
    spark: SparkSession,
    source: str | Database,
    table: str,
    columns: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Full scan of the chosen columns of one source table.

    ``schema`` declares the source types; when it is given only its fields
    are read.  ``columns`` picks and orders the output.  No row is filtered,
    converted or de-duplicated.
    """
    if schema is None and table in ALL_TABLES:
        schema = ALL_TABLES[table].source_schema()
    if schema is not None and columns is not None:
        by_name = {f.name: f for f in schema.fields}
        schema = T.StructType([by_name[c] for c in columns])

    if isinstance(source, str) and source.startswith("jdbc:"):
        source = Database(source)
    if isinstance(source, Database):
        df = read_database(spark, source, table, ALL_TABLES[table].key if table in ALL_TABLES else None)
        if schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    elif source.startswith("catalog:"):
        namespace = source[len("catalog:") :]
        df = spark.table(f"{namespace}.{table}" if namespace else table)
        if schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    else:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(table_path(spark, source, table))

    if columns is not None:
        df = df.select(*columns)
    return df
