"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, tables folder) and works on all that the stage
before it kept.  Between stages the documents are stored in the shared folder, so a
lost executor never costs more than the stage at hand.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenledger.llm.benchmark_leaks import read_items, remove_leaks
from tokenledger.llm.corpus import read_documents
from tokenledger.llm.packing import pack_texts
from tokenledger.llm.repeated_passages import remove_repeats
from tokenledger.llm.simhash import remove_near_duplicates
from tokenledger.llm.toxicity import read_labels, remove_toxic
from tokenledger.sources.storage import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return remove_toxic(docs, read_labels(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a text that is all repeats ends up empty."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_leaks(docs, read_items(spark, tables_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
