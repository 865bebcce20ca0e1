"""Dense surrogate keys without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY id)`` with no partition moves the whole table
into one task.  Here the same numbering is built in parallel:

1. identical rows are collapsed into one row with a copy count (partial
   aggregation before the shuffle, so even a group of copies holding a third
   of the table is one row afterwards);
2. the distinct rows are range-partitioned and sorted by the numbering order
   followed by all remaining columns, which makes the order total and the
   result repeatable;
3. that layout is checkpointed to the shared folder, which pins partition
   contents for the next two steps and cuts the lineage;
4. per-partition copy totals (one number per partition) give each
   partition's starting key;
5. each partition numbers its rows by a running sum of copy counts, in Arrow
   batches;
6. every distinct row expands back into its copies with consecutive keys.
   Rows with very many copies are split into chunks that are spread over
   tasks before they expand.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.session import checkpoint_root

# Copies expanded by one task at most; larger groups are split first.
EXPAND_CHUNK = 1 << 16

_COPIES = "__copies"
_PART = "__part"
_FIRST = "__first"
_CHUNK = "__chunk"


def _first_keys(offsets: dict[int, int]):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running: int | None = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if running is None:
                running = offsets[batch.column(_PART)[0].as_py()]
            copies = batch.column(_COPIES)
            ends = pc.add(pc.cumulative_sum(copies), pa.scalar(running, pa.int64()))
            first = pc.add(pc.subtract(ends, copies), pa.scalar(1, pa.int64()))
            running = ends[-1].as_py()
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [first], names=list(batch.schema.names) + [_FIRST]
            )

    return number


def with_surrogate_key(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: keys 1..n, dense, ascending by ``order_by`` (NULLs first).

    Ties on ``order_by`` are broken by the remaining columns, so two runs
    over the same rows give the same keys; identical rows take consecutive
    keys.  The key becomes the first column.  ``partitions`` fixes the
    number of range partitions; by default it follows
    ``spark.sql.shuffle.partitions`` and adaptive execution may merge them.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = df.columns
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Without an explicit count, adaptive execution may merge neighbouring
    # range partitions; merged partitions stay adjacent, so the order holds.
    range_args = (partitions,) if partitions else ()
    ordering = list(order_by) + [c for c in cols if c not in order_by]
    sort_exprs = [F.col(c).asc_nulls_first() for c in ordering]

    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    laid_out = (
        distinct_rows.repartitionByRange(*range_args, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    stats = laid_out.groupBy(_PART).agg(F.sum(_COPIES).alias("rows"), F.max(_COPIES).alias("most")).collect()
    offsets: dict[int, int] = {}
    running = 0
    most = 0
    for row in sorted(stats, key=lambda r: r[_PART]):
        offsets[row[_PART]] = running
        running += row["rows"]
        most = max(most, row["most"])

    numbered_schema = T.StructType(laid_out.schema.fields + [T.StructField(_FIRST, T.LongType(), False)])
    numbered = laid_out.mapInArrow(_first_keys(offsets), numbered_schema)

    def expand(rows: DataFrame, lo: Column, hi: Column) -> DataFrame:
        return rows.select(F.explode(F.sequence(lo, hi)).alias(name), *cols)

    last = F.col(_FIRST) + F.col(_COPIES) - 1
    if most <= EXPAND_CHUNK:
        return expand(numbered, F.col(_FIRST), last)

    few = expand(numbered.where(F.col(_COPIES) <= EXPAND_CHUNK), F.col(_FIRST), last)
    many = (
        numbered.where(F.col(_COPIES) > EXPAND_CHUNK)
        .withColumn(_CHUNK, F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(_COPIES) - 1) / EXPAND_CHUNK).cast("long"))))
        .repartition(n)
    )
    lo = F.col(_FIRST) + F.col(_CHUNK) * EXPAND_CHUNK
    many = expand(many, lo, F.least(last, lo + EXPAND_CHUNK - 1))
    return few.unionByName(many)
