"""Turns raw documents into token sequences for training a language model.

Each stage works on what the one before it kept. Its result is stored in the
shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mintscope.llm import bpe, contamination, language, near_copies, repeats
from mintscope.llm.gathering import store, table


def recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language cannot be told."""
    return language.keep_recognised(docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; drop documents left empty."""
    return repeats.drop_repeats(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote items of the table ``benchmark``."""
    return contamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it exactly."""
    return bpe.round_trips(docs, bpe.default_vocabulary())


STAGES = [
    ("language", recognised_languages),
    ("repeated passages", new_passages),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
