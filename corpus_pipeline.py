"""From raw documents to packed training sequences.

Each stage works on all rows that the one before it kept, and its result is
written before the next one starts, so a lost executor costs at most one stage's
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cutpoint.llm import decontamination, near_duplicates, packing, quality, queries, toxicity
from cutpoint.sources.shared import shared_dir
from cutpoint.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labels outside the held-out fifth scores below one half."""
    return toxicity.keep_civil(docs, read_table(spark, sf_dir, "labels").where(~queries.held_out()))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current policy of the quality rules."""
    return quality.keep_passing(docs, "v2")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by a similarity of 80 percent or more."""
    return near_duplicates.keep_one_of_each(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of the remaining documents with its place in a training sequence."""
    return packing.pack_documents(docs, queries.tokenizer_path(), queries.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = shared_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
