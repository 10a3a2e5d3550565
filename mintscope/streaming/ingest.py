"""Deduplicating ingestion of the trade feed into a day-partitioned table.

Each micro-batch is merged into the table: rows equal in everything but
``ingested_at`` collapse to one, keeping the earliest arrival, and rows
already stored are skipped. The merge reads back only the days the batch
touches (the anti join on the partition column prunes the others), so late
rows, up to four days after their block time, land in their own day without
rewriting anything.

A batch's append either commits whole or not at all, and a batch that runs
again after a stop finds its rows already stored, so re-running or resuming
never stores a row twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.session import table_path, use_utc
from mintscope.sources.catalog import read_if_exists
from mintscope.streaming.common import MAX_FILES, TRADE_KEY, run_available, trade_stream

INGEST_COLUMNS = ["day"] + TRADE_KEY + ["ingested_at"]


def merge_batch(batch: DataFrame, path: str) -> None:
    """Append the batch's new distinct rows to the table at ``path``.

    Only the partitions of the days the batch touches are read back: the
    batch's distinct days (a short list, bounded by the time the batch
    spans) become a partition filter on the stored table. The batch is
    persisted while it is used twice.
    """
    spark = batch.sparkSession
    fresh = (batch.groupBy(*TRADE_KEY).agg(F.min("ingested_at").alias("ingested_at"))
             .withColumn("day", F.to_date("block_time"))).persist()
    try:
        new = fresh
        stored = read_if_exists(spark, path)
        if stored is not None:
            days = [r.day for r in fresh.select("day").distinct().collect()]
            touched = stored.where(F.col("day").isin(*days))
            cond = reduce(lambda a, b: a & b, [fresh[c].eqNullSafe(touched[c]) for c in TRADE_KEY],
                          fresh["day"] == touched["day"])
            new = fresh.join(touched.select(*TRADE_KEY, "day"), cond, "left_anti")
        (new.select(*INGEST_COLUMNS).hint("rebalance", "day")
         .write.mode("append").partitionBy("day").parquet(path))
    finally:
        fresh.unpersist()


def ingest_trades(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files_per_trigger: int = MAX_FILES) -> None:
    """Run the ingestion stream over everything available at ``source``."""
    use_utc(spark)
    stream = trade_stream(spark, source, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda batch, _batch_id: merge_batch(batch, table))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    run_available(query)


def trade_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest ``{root}/nft_trades.parquet`` into the day-partitioned trade table
    and return the table."""
    table = table_path(spark, "trades_ingested", root)
    checkpoint = table_path(spark, "_checkpoints/trades_ingested", root)
    ingest_trades(spark, f"{root.rstrip('/')}/nft_trades.parquet", table, checkpoint)
    return spark.read.parquet(table).select(F.col("day").cast("date").alias("day"), *INGEST_COLUMNS[1:])
