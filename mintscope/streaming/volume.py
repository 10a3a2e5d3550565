"""Running per-platform daily trade counts and USD volume over the trade feed.

Each micro-batch is merged into a table of distinct trades, and the totals of
the days it touches are computed again from that table and replaced. A row
counts however late it arrives, and a batch that runs again after a stop
repairs its days. No state is kept between batches but the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.session import table_path, use_utc
from mintscope.sources.catalog import read_if_exists
from mintscope.streaming.common import MAX_FILES, run_available, trade_stream
from mintscope.streaming.ingest import merge_batch


def refresh_totals(batch: DataFrame, trades: str, totals: str) -> None:
    """Merge ``batch`` into the table ``trades`` and replace the totals of its
    days. The days come from the batch itself, not from the rows that are new,
    so a repeated batch completes what an interrupted one left undone."""
    merge_batch(batch, trades)
    days = [r.day for r in batch.select(F.to_date("block_time").alias("day")).distinct().collect()]
    stored = read_if_exists(batch.sparkSession, trades)
    if stored is None:
        return
    (stored.where(F.col("day").isin(*days)).groupBy("platform", "day")
     .agg(F.count(F.lit(1)).alias("trades"), F.sum("usd_amount").alias("usd_volume"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(totals))


def platform_volume(spark: SparkSession, source: str, folder: str, checkpoint: str,
                    max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Run the stream over everything available at ``source`` and return the
    totals per (platform, day). ``folder`` holds the two tables."""
    use_utc(spark)
    query = (trade_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, _batch_id: refresh_totals(batch, f"{folder}/trades", f"{folder}/totals"))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    run_available(query)
    stored = read_if_exists(spark, f"{folder}/totals")
    if stored is None:
        return spark.createDataFrame([], "platform string, day date, trades bigint, usd_volume double")
    return stored.select("platform", F.col("day").cast("date").alias("day"), "trades", "usd_volume")


def streaming_platform_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per-platform daily trades and USD volume of ``{root}/nft_trades.parquet``
    read as a stream."""
    folder = table_path(spark, "platform_volume", root)
    checkpoint = table_path(spark, "_checkpoints/platform_volume_by_day", root)
    return platform_volume(spark, f"{root.rstrip('/')}/nft_trades.parquet", folder, checkpoint)
