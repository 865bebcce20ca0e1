"""Corpus preparation: raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, source) and returns the documents
that it keeps, with their columns; the last returns the packed pieces. ``run`` applies them to the
table ``documents`` and stores every stage's result, so a later stage reads it from shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import exact_dedup, near_dedup, packing, surrogates, toxicity
from shopstar.llm.tables import read_table, tokenizer_file
from shopstar.session import new_run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    model = toxicity.fit(toxicity.training_rows(read_table(spark, source, "labels"), docs))
    name = "_".join(["toxicity", *docs.columns])  # none of the columns has this name
    scored = toxicity.score(docs, model, name=name)
    return scored.where(F.col(f"`{name}`") < 0.5).drop(name)


def _kept(docs: DataFrame, groups: DataFrame) -> DataFrame:
    kept = groups.where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def without_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group that differs in white space only."""
    return _kept(docs, exact_dedup.exact_groups(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, similarity of 0.8)."""
    return _kept(docs, near_dedup.near_duplicates(docs))


def without_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    replaced = surrogates.replace_personal_data(docs, secret="corpus")
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.expr("if(n_replaced > 0, cast(char_length(text) as long), n_chars)"))
    return replaced.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pieces of all documents, placed in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``source``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, source, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
