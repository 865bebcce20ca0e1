"""Plain SQL (DuckDB dialect) of the constraint checks, audits and star checks.

The per-table statements are spelled out from the table contracts: one
``GROUP BY`` per key, one ``NOT EXISTS`` per reference, one filtered count
per column.
"""

from __future__ import annotations

from pyspark.sql import types as T

from shopstar.contracts import RAW_TABLES, Column
from shopstar.plans.validation import DOMAIN_TABLES


def _domain_test(col: Column) -> str | None:
    name = col.name
    if col.source_only:
        return None
    if col.is_text and col.max_length is not None:
        text = f"CAST({name} AS VARCHAR)" if isinstance(col.source_type, T.DecimalType) else name
        return f"length({text}) > {col.max_length}"
    if isinstance(col.raw_type, T.IntegerType):
        v = f"round({name}, 0)" if isinstance(col.source_type, T.DecimalType) else name
        return f"({v} < -2147483648 OR {v} > 2147483647)"
    if isinstance(col.raw_type, T.DecimalType):
        return f"abs(round({name}, {col.raw_type.scale})) >= 10000000000"
    return None


CHECK_PRIMARY_KEY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({c.key} AS BIGINT) AS key_value, count(*) AS rows FROM {t} "
    f"GROUP BY {c.key} HAVING count(*) > 1 OR {c.key} IS NULL"
    for t, c in RAW_TABLES.items()
)

CHECK_FOREIGN_KEY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS child_table, '{r.column}' AS child_column, CAST(x.{r.column} AS BIGINT) AS value, "
    f"count(*) AS rows FROM {t} x WHERE x.{r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_key} = x.{r.column}) GROUP BY x.{r.column}"
    for t, c in RAW_TABLES.items()
    for r in c.references
)

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{col.name}' AS column_name, count(*) FILTER (WHERE {col.name} IS NULL) AS rows "
    f"FROM {t}"
    for t, c in RAW_TABLES.items()
    for col in c.columns
    if col.required
)

CHECK_DOMAIN = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{col.name}' AS column_name, count(*) FILTER (WHERE {_domain_test(col)}) AS rows "
    f"FROM {t}"
    for t in DOMAIN_TABLES
    for col in RAW_TABLES[t].columns
    if _domain_test(col) is not None
)


def _quarantine_parts() -> list[str]:
    parts = []
    for t, c in RAW_TABLES.items():
        k = c.key
        parts.append(
            f"SELECT '{t}' AS table_name, 'primary_key' AS rule, '{k}' AS column_name, CAST(x.{k} AS BIGINT) AS row_id "
            f"FROM {t} x WHERE x.{k} IS NULL OR x.{k} IN (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)"
        )
        for r in c.references:
            parts.append(
                f"SELECT '{t}', 'foreign_key', '{r.column}', CAST(x.{k} AS BIGINT) FROM {t} x "
                f"WHERE x.{r.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_key} = x.{r.column})"
            )
        for col in c.columns:
            if col.required:
                parts.append(
                    f"SELECT '{t}', 'not_null', '{col.name}', CAST(x.{k} AS BIGINT) FROM {t} x WHERE x.{col.name} IS NULL"
                )
            test = _domain_test(col) if t in DOMAIN_TABLES else None
            if test is not None:
                parts.append(f"SELECT '{t}', 'domain', '{col.name}', CAST({k} AS BIGINT) FROM {t} WHERE {test}")
    return parts


QUARANTINE_RAW_ROWS = "\nUNION ALL\n".join(_quarantine_parts())
