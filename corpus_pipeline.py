"""Prepares a training corpus from `documents`: five stages, each written out and read again by the next.

Run it with `run(spark, folder)`, where the folder holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmart.llm import decontamination, mixing, simhash, suffix_dedup, toxicity
from seriesmart.llm.storage import written
from seriesmart.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labelled ones takes for toxic."""
    model = toxicity.train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles differ in three bits at most."""
    return simhash.one_of_each_group(docs, shingle_words=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every string of 50 bytes that an earlier document holds too."""
    return suffix_dedup.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources reach their target weights; `copy` numbers the repeats."""
    return mixing.repeated(mixing.mix(docs, mixing.cycled_weights(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made of all documents in a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
