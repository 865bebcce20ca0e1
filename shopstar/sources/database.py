"""Databases reached over JDBC: reading in even shares, and publishing tables by name.

A large table is read in ranges of its key. Ids are rarely spread evenly, so the database counts
the rows of ever finer spans where there are many, and the spans are joined to ranges of about
equal size. Published tables are written beside the earlier ones and take over their names in one
transaction.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spans into which a crowded span is cut to find out where its rows are.
SPANS = 64
#: Endings of the names under which tables wait to be published or to be removed.
NEXT, FORMER = "_next", "_former"


class DatabaseError(RuntimeError):
    """A database refused a connection or a statement; the message never holds the password."""


@dataclass(frozen=True)
class Database:
    """Address of a database, who signs in, and how large tables are read."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    #: Key ranges read at once from each table.
    ranges: int = 1
    #: Rows fetched in one round trip.
    fetch_rows: int = 10_000

    def options(self) -> dict[str, str]:
        known = {"user": self.user, "password": self.password, "fetchsize": str(self.fetch_rows), "preferTimestampNTZ": "true"}
        return {name: value for name, value in known.items() if value is not None}

    def without_password(self, message: object) -> str:
        return str(message).replace(self.password, "***") if self.password else str(message)


@contextmanager
def _safe_errors(database: Database) -> Iterator[None]:
    try:
        yield
    except DatabaseError:
        raise
    except Exception as error:
        raise DatabaseError(database.without_password(error)) from None


@contextmanager
def _connection(spark: SparkSession, database: Database) -> Iterator:
    jvm = spark.sparkContext._jvm
    properties = jvm.java.util.Properties()
    for name in ("user", "password"):
        if getattr(database, name) is not None:
            properties.setProperty(name, getattr(database, name))
    with _safe_errors(database):
        connection = jvm.java.sql.DriverManager.getConnection(database.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _run(connection, *statements: str) -> None:
    statement = connection.createStatement()
    try:
        for sql in statements:
            statement.execute(sql)
    finally:
        statement.close()


def _names(connection) -> set[str]:
    found, names = connection.getMetaData().getTables(connection.getCatalog(), connection.getSchema(), "%", None), set()
    while found.next():
        names.add(found.getString("TABLE_NAME").lower())
    found.close()
    return names


def table_names(spark: SparkSession, database: Database) -> set[str]:
    """Names of all tables and views that the user sees in the current schema, in lower case."""
    with _connection(spark, database) as connection:
        return _names(connection)


def _query(spark: SparkSession, database: Database, sql: str) -> list:
    return spark.read.format("jdbc").option("url", database.url).options(**database.options()).option("query", sql).load().collect()


def key_ranges(spark: SparkSession, database: Database, table: str, key: str) -> list[str]:
    """Conditions that deal the rows of ``table`` into ranges of ``key`` with about equally many rows.

    Every row meets exactly one of them, one without key the first. No range holds more than
    twice its share, unless a single key does.
    """
    with _safe_errors(database):
        quoted = f'{spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url).quoteIdentifier(key)}'
        low, high, rows = _query(spark, database, f"SELECT MIN({quoted}) a, MAX({quoted}) b, COUNT({quoted}) c FROM {table}")[0]
        if database.ranges < 2 or not rows or low == high:
            return ["1 = 1"]
        low, high, share = int(low), int(high) + 1, int(rows) / database.ranges
        waiting, spans = [(low, high, int(rows))], []
        while waiting:
            start, end, held = waiting.pop()
            if held <= share / 2 or end - start == 1:
                spans.append((start, held))
                continue
            width = -(-(end - start) // SPANS)
            offset = f"({quoted} - {start}) - MOD({quoted} - {start}, {width})"
            cut = f"SELECT {offset} AS place FROM {table} WHERE {quoted} >= {start} AND {quoted} < {end}"
            for place, held in _query(spark, database, f"SELECT place, COUNT(*) AS held FROM ({cut}) cut GROUP BY place"):
                first = start + int(place)
                waiting.append((first, min(first + width, end), int(held)))
    cuts, taken = [], 0
    for start, held in sorted(spans):
        if taken and taken + held > share:
            cuts.append(start)
            taken = 0
        taken += held
    if not cuts:
        return ["1 = 1"]
    between = [f"{quoted} >= {a} AND {quoted} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{quoted} < {cuts[0]} OR {quoted} IS NULL", *between, f"{quoted} >= {cuts[-1]}"]


def read(spark: SparkSession, database: Database, table: str, key: str | None = None) -> DataFrame:
    """The whole table, in ranges of ``key`` if the database asks for several. Nothing is written."""
    with _safe_errors(database):
        conditions = key_ranges(spark, database, table, key) if key and database.ranges > 1 else ["1 = 1"]
        return spark.read.jdbc(database.url, table, predicates=conditions, properties=database.options())


def _renamed(url: str, names: Sequence[tuple[str, str]]) -> list[str]:
    """Statements that give tables new names; one for all where a transaction cannot hold several."""
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return ["RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in names)]
    form = "RENAME TABLE {} TO {}" if url.startswith("jdbc:derby:") else "ALTER TABLE {} RENAME TO {}"
    return [form.format(old, new) for old, new in names]


def publish(tables: Mapping[str, DataFrame], database: Database, prefix: str = "") -> None:
    """Write all tables to the database, then let them replace the earlier ones of their names at once.

    A stop before the switch leaves the earlier tables; what it leaves beside them goes with the
    next publication, as do the tables that were replaced.
    """
    spark = next(iter(tables.values())).sparkSession
    names = [prefix + name for name in tables]

    def remove(ending: str) -> None:
        with _connection(spark, database) as connection:
            there = _names(connection)
            _run(connection, *[f"DROP TABLE {n}{ending}" for n in names if f"{n}{ending}".lower() in there])

    remove(NEXT)
    remove(FORMER)
    for name, table in tables.items():
        with _safe_errors(database):
            table.write.jdbc(database.url, prefix + name + NEXT, mode="errorifexists", properties=database.options())
    with _connection(spark, database) as connection:
        there = _names(connection)
        former = [(n, n + FORMER) for n in names if n.lower() in there]
        _run(connection, *_renamed(database.url, [*former, *[(n + NEXT, n) for n in names]]))
    remove(FORMER)


def filled_columns(spark: SparkSession, database: Database, names: Sequence[str]) -> DataFrame:
    """What a reader finds under the given names: each column with its place, the rows, and how many hold a value."""
    found = None
    for name in names:
        table = read(spark, database, name)
        columns = [
            F.struct(F.lit(c.lower()).alias("column_name"), F.lit(i).alias("position"), F.count(f"`{c}`").alias("filled"))
            for i, c in enumerate(table.columns, 1)
        ]
        one = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*columns).alias("columns"))
        one = one.select(F.lit(name.lower()).alias("table_name"), "rows", F.explode("columns").alias("c"))
        one = one.select("table_name", "c.column_name", "c.position", "rows", "c.filled")
        found = one if found is None else found.union(one)
    return found
