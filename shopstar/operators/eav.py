"""Flattening entity-attribute-value rows into typed columns.

Value rows are filtered to the wanted attribute ids first (the filter reaches
the Parquet scan), then reduced to one row per entity with one conditional
aggregate per attribute.  Aggregating each value table before joining it to
the entities keeps the cost linear: the entities never multiply against
the value rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.contracts import DEFAULT_COLLATION
from shopstar.functions.columns import greatest_text
from shopstar.operators.joins import lookup


def pivot_attributes(
    values: DataFrame,
    entity: str,
    attributes: Mapping[str, int],
    value_col: str = "value",
    attribute_col: str = "attribute_id",
    where: Column | None = None,
    text_collation: str | None = None,
    text: bool = False,
) -> DataFrame:
    """One row per entity with one column per named attribute.

    Each column is the greatest non-NULL value of its attribute; a missing
    attribute gives NULL and other attribute ids are ignored.  For text
    values the greatest is taken under ``text_collation`` (ties by code
    points) and the raw text is returned.
    """
    ids = list(attributes.values())
    rows = values.where(F.col(attribute_col).isin(ids))
    if where is not None:
        rows = rows.where(where)
    aggs = []
    for name, attr in attributes.items():
        picked = F.when(F.col(attribute_col) == F.lit(attr), F.col(value_col))
        if text:
            aggs.append(greatest_text(picked, text_collation).alias(name))
        else:
            aggs.append(F.max(picked).alias(name))
    return rows.groupBy(entity).agg(*aggs)


def attach_attributes(
    entities: DataFrame,
    entity_key: str,
    pivots: list[tuple[DataFrame, str]],
) -> DataFrame:
    """Left-join each pivot (one row per entity) onto the entities.

    Entities without values stay, with NULL columns.
    """
    out = entities
    for pivot, pivot_key in pivots:
        cols = [c for c in pivot.columns if c != pivot_key]
        out = lookup(out, pivot, entity_key, pivot_key, cols)
    return out


def product_text_pivot(
    varchar_values: DataFrame, name_attribute: int, collation: str | None = DEFAULT_COLLATION, store_id: int = 0
) -> DataFrame:
    """Product names of the default store: one row per product."""
    return pivot_attributes(
        varchar_values,
        "entity_id",
        {"product_name": name_attribute},
        where=F.col("store_id") == F.lit(store_id),
        text=True,
        text_collation=collation,
    )
