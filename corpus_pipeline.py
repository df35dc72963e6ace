"""Preparing a training corpus from raw documents, stage by stage.

    spark-submit corpus_pipeline.py /data/corpus

Toxic documents go, one document of each group of near duplicates stays, benchmark passages are
cut out, the sources are mixed to their target weights, and the result is shuffled into shards.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from storelens.llm.queries import SHARDS, word_count
from storelens.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity tagger, learned from the labelled ones, does not reject."""
    scored = toxicity.find_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of benchmark items, and without those that are mostly such."""
    clean = decontamination.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, or up to three times."""
    measured = docs.withColumns({"_sources": F.array("source"), "_words": word_count("text")})
    mixed, _, _ = mixing.mix_sources(measured, "_sources", "_words")
    repeated = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*docs.columns)


def shuffle_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their `shard` and their place in its shuffled order, `slot`."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", cut_benchmarks),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prepared corpus. Each stage's result is written and read again by the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.getOrCreate(), sys.argv[1]).inputFiles())
