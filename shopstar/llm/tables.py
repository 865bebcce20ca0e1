"""Reading the text tables and storing intermediate results for reuse."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstar.session import checkpoint_root


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of the folder ``source``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder of ``spark.checkpoint.dir``.

    A lost executor then costs its running tasks only, and later steps do not repeat the work.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def map_batches(
    df: DataFrame, schema: str, convert: Callable[[Iterator[pa.RecordBatch]], Iterator[dict | pa.RecordBatch]]
) -> DataFrame:
    """``mapInArrow`` for functions that yield columns by name in the order of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in convert(batches):
            yield pa.RecordBatch.from_pydict(columns) if isinstance(columns, dict) else columns

    return df.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
