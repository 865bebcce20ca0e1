"""Join operators of the pipeline.

All are equi-joins in which NULL keys never match.  A plain shuffle join
would send every NULL key to the same partition (guest orders, lines without
product, customers without master), so for nullable keys the join key is
``coalesce(key, hash of the row)``: NULL-key rows spread
over all partitions by their hash, and the extra join condition
``key IS NOT NULL`` keeps them from matching anything.  The left side is still scanned once and shuffled
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.session import checkpoint_root

#: Rows of an id set that every task gets at most, each for up to 64 ids; a larger set is joined by a shuffle.
SENT_WHOLE = 1 << 21
#: The same for the entries of ``packed_values``, each for up to 64 ids with one value.
VALUES_SENT_WHOLE = 1 << 22


def _bits() -> Column:
    """The ids of a group of ``_words``, one bit each."""
    return F.expr("bit_or(shiftleft(1L, cast(__id & 63 as int)))").alias("__bits")


def _words(df: DataFrame, key: str) -> GroupedData:
    """The non-NULL values of ``key``, grouped by 64 neighbouring ids."""
    ids = df.select(F.col(key).cast("long").alias("__id")).where("__id is not null")
    return ids.groupBy(F.shiftright("__id", 6).alias("__word"))


def spread_key(df: DataFrame, key: str) -> Column:
    """Join key of ``df``: the key itself, or a hash of the row where the key is NULL."""
    data_type = df.schema[key].dataType
    salt = F.xxhash64(*df.columns)
    if isinstance(data_type, T.IntegerType):
        salt = F.hash(*df.columns)
    elif not isinstance(data_type, T.LongType):
        salt = salt.cast(data_type)
    return F.coalesce(F.col(key), salt)


def _condition(df: DataFrame, key: str, right_key: Column, spread_nulls: bool) -> Column:
    if not spread_nulls:
        return df[key] == right_key
    return (spread_key(df, key) == right_key) & df[key].isNotNull()


def lookup(
    df: DataFrame,
    other: DataFrame,
    left_key: str,
    right_key: str,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
    spread_nulls: bool = True,
) -> DataFrame:
    """Left join adding ``columns`` of ``other``; unmatched rows keep NULLs.

    Repeated matches multiply rows.  ``where`` limits the right side before
    the join, never after, so unmatched left rows survive it.  Turn
    ``spread_nulls`` off for keys that are required: the plain key keeps the
    join's output partitioning for a following join on the same key.
    """
    right = other if where is None else other.where(where)
    cols = list(columns) if columns is not None else [c for c in right.columns if c != right_key]
    rk = "__lookup_key"
    right = right.select(F.col(right_key).alias(rk), *[F.col(c) for c in cols])
    cond = _condition(df, left_key, right[rk], spread_nulls)
    return df.join(right, cond, "left").drop(rk)


def flag_exists(
    df: DataFrame, other: DataFrame, left_key: str, right_key: str, name: str, spread_nulls: bool = True
) -> DataFrame:
    """Add boolean ``name``: does some row of ``other`` carry this key?

    Never multiplies rows: the right side is reduced to distinct keys first,
    with partial aggregation before its shuffle.
    """
    keys = (
        other.where(F.col(right_key).isNotNull())
        .groupBy(F.col(right_key).alias("__exists_key"))
        .agg(F.lit(True).alias("__hit"))
    )
    cond = _condition(df, left_key, keys["__exists_key"], spread_nulls)
    flag = F.coalesce(F.col("__hit"), F.lit(False)).alias(name)
    return df.join(keys, cond, "left").select(*[df[c] for c in df.columns], flag)


def substitute_key(
    df: DataFrame, dim: DataFrame, id_col: str, dim_id: str, key: str, position: int | None = None
) -> DataFrame:
    """Replace ``id_col`` by the dimension's surrogate ``key``.

    Unmatched ids (NULL, deleted or unknown) give a NULL key; there is no
    'unknown' member.  The key column takes the id's position unless
    ``position`` says otherwise.
    """
    looked = lookup(df, dim.select(dim_id, key), id_col, dim_id, [key])
    cols = [c for c in df.columns]
    at = cols.index(id_col) if position is None else position
    cols.remove(id_col)
    cols.insert(at, key)
    return looked.select(*cols)


def with_parent_key(dim: DataFrame, id_col: str, parent_col: str, key: str, out: str) -> DataFrame:
    """Add ``out``: the smallest ``key`` among rows whose ``id_col`` is this row's parent.

    Resolves one level only and never changes the row count; a missing or
    dangling parent gives NULL.
    """
    parents = dim.groupBy(F.col(id_col).alias("__parent")).agg(F.min(key).alias(out))
    return lookup(dim, parents, parent_col, "__parent", [out])


def _sent(words: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(words) if rows <= SENT_WHOLE else words


def id_set(df: DataFrame, key: str) -> DataFrame:
    """The non-NULL values of ``key``, for ``where_in``: one bit each, 64 neighbouring ids in a row."""
    checkpoint_root(df.sparkSession)
    words = _words(df, key).agg(_bits()).checkpoint()
    return _sent(words, words.count())


def crowded_ids(df: DataFrame, key: str) -> DataFrame:
    """An id set of every value that ``key`` holds more than once, and of its neighbours."""
    checkpoint_root(df.sparkSession)
    words = _words(df, key).agg(_bits(), F.count(F.lit(1)).alias("__rows")).where("__rows > bit_count(__bits)")
    words = words.select("__word", F.lit(-1).cast("long").alias("__bits")).checkpoint()
    return _sent(words, words.count())


def where_in(df: DataFrame, key: str, ids: DataFrame, inside: bool = True) -> DataFrame:
    """Rows whose ``key`` is in an ``id_set``, or all others (NULL keys too) if not ``inside``.

    Rows stay where they are, unless the set is too large to be sent to every task.
    """
    found = lookup(df.withColumn("__at", F.shiftright(F.col(key).cast("long"), 6)), ids, "__at", "__word", ["__bits"])
    held = F.coalesce(F.expr(f"getbit(__bits, cast(cast(`{key}` as long) & 63 as int)) = 1"), F.lit(False))
    return found.where(held if inside else ~held).select(df.columns)


def packed_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """What ``column`` holds for each id, for ``lookup_packed``: 64 neighbouring ids in a row.

    Meant for columns with few different values, as ids share an entry if they hold the same
    value equally often.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(key).cast("long").alias("__id"), F.col(column).alias("value")).where("__id is not null")
    counted = rows.groupBy("__id", "value").agg(F.count(F.lit(1)).alias("copies"))
    sets = counted.groupBy(F.shiftright("__id", 6).alias("__word"), "value", "copies").agg(_bits())
    entries = F.collect_list(F.struct("value", "copies", F.col("__bits").alias("bits")))
    return sets.groupBy("__word").agg(entries.alias("__entries")).checkpoint()


def lookup_packed(df: DataFrame, key: str, values: DataFrame, column: str) -> DataFrame:
    """``lookup`` of one column from stored ``packed_values``: repeated matches multiply rows.

    Rows stay where they are, unless the values are too many to be sent to every task.
    """
    sent = (values.agg(F.sum(F.size("__entries"))).first()[0] or 0) <= VALUES_SENT_WHOLE
    id_ = F.col(key).cast("long")
    at = df.withColumn("__at", F.shiftright(id_, 6))
    found = lookup(at, F.broadcast(values) if sent else values, "__at", "__word", ["__entries"], spread_nulls=not sent)
    bit = id_.bitwiseAND(F.lit(63)).cast("int")
    own = F.filter("__entries", lambda e: F.getbit(e["bits"], bit) == 1)
    repeated = F.flatten(F.transform(own, lambda e: F.array_repeat(e["value"], e["copies"].cast("int"))))
    return found.select(*df.columns, F.explode_outer(repeated).alias(column))
