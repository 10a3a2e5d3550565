"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mintscope.sources.tables import SCHEMAS

# Files read per micro-batch, so that a first run does not take the whole
# backlog at once.
MAX_FILES = 1000

TRADE_KEY = ["tx_hash", "block_time", "platform", "nft_contract_address", "nft_token_id",
             "buyer", "seller", "original_amount", "currency_contract", "usd_amount"]


def trade_stream(spark: SparkSession, source: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """The trade feed at ``source`` (a folder new parquet files land in, or one
    parquet file) read as a stream with the declared schema.

    The file source watches folders; a single file is matched through a glob
    of its own name, which also still matches a folder of that name.
    """
    if source.endswith(".parquet"):
        source = source + "*"
    return (spark.readStream.schema(SCHEMAS["nft_trades"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
