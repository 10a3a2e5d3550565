"""Loading job for the whole set of chain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mintscope.sources import loading


def load_chain_tables(spark: SparkSession, root: str) -> DataFrame:
    """Validate and publish all twelve chain tables; one count row per table."""
    return loading.load_chain_tables(spark, root)
