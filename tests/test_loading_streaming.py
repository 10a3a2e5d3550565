"""Loading with validation, streaming ingestion across restarts, and the
incremental audit table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mintscope.plans import wash
from mintscope.sources import loading
from mintscope.streaming.ingest import ingest_trades, merge_batch
from mintscope.streaming.volume import platform_volume
from tests.frames import addr, h, table, ts


def trade(n, when, arrived=None, buyer=None, usd=1.0, platform="lumen"):
    return {"tx_hash": h(n), "block_time": ts(when), "platform": platform,
            "nft_contract_address": addr(0xC1), "nft_token_id": str(n), "buyer": buyer or addr(0xA),
            "seller": addr(0xB), "original_amount": 10, "currency_contract": addr(0xE1),
            "usd_amount": usd, "ingested_at": ts(arrived or when)}


def write_folder(spark, root, name, df):
    df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def test_loader_sets_aside_invalid_rows_and_reads_hex_text(spark, tmp_path):
    root = str(tmp_path / "tables")
    good = table(spark, "nft_trades", [trade(1, "2024-01-01T00:00:00")])
    write_folder(spark, root, "nft_trades", good)
    # Made-up rows: one with a hex-text address, one too short, one without a token id.
    txt = spark.createDataFrame(
        [("0x" + addr(0xAB).hex().upper(), "label one"), ("0xabcd", "short"), (None, "no address")],
        "address string, label string").withColumn("kind", F.lit("ens name"))
    write_folder(spark, root, "address_labels", txt.select("address", "kind", "label"))
    for name in ("market_payments", "market_tokens", "chain_txs", "call_traces", "nft_transfers",
                 "decoded_calls", "royalty_updates", "erc20_tokens", "nft_collections", "usd_prices"):
        write_folder(spark, root, name, table(spark, name, []))
    counts = {r.table_name: (r.rows_read, r.rows_valid, r.rows_invalid)
              for r in loading.load_chain_tables(spark, root).collect()}
    assert counts["nft_trades"] == (1, 1, 0)
    assert counts["address_labels"] == (3, 1, 2)
    assert spark.table("address_labels").collect()[0].address == addr(0xAB)
    assert spark.table("quarantine").where(F.col("table_name") == "address_labels").count() == 2


def test_loader_fails_on_missing_column(spark, tmp_path):
    root = str(tmp_path / "bad")
    write_folder(spark, root, "erc20_tokens", spark.createDataFrame([(b"x" * 20,)], "contract_address binary"))
    with pytest.raises(loading.SchemaMismatch):
        loading.load_chain_table(spark, root, "erc20_tokens")


def test_loader_fails_on_unreadable_type(spark, tmp_path):
    root = str(tmp_path / "bad2")
    df = spark.createDataFrame([(b"x" * 20, "WETH", "eighteen")],
                               "contract_address binary, symbol string, decimals string")
    write_folder(spark, root, "erc20_tokens", df)
    with pytest.raises(loading.SchemaMismatch):
        loading.load_chain_table(spark, root, "erc20_tokens")


def test_ingest_merges_replays_and_resumes_without_duplicates(spark, tmp_path):
    source, table_dir, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = table(spark, "nft_trades", [trade(1, "2024-01-01T10:00:00", "2024-01-01T10:00:05"),
                                        trade(2, "2024-01-01T11:00:00", buyer=None)])
    first.write.mode("append").parquet(source)
    ingest_trades(spark, source, table_dir, ckpt)
    # A later file: a replay of trade 1 arriving later, a late trade of an earlier day, and a
    # replay of the NULL-buyer trade.
    second = table(spark, "nft_trades", [trade(1, "2024-01-01T10:00:00", "2024-01-02T09:00:00"),
                                         trade(3, "2023-12-30T23:00:00", "2024-01-02T09:00:00"),
                                         trade(2, "2024-01-01T11:00:00", buyer=None)])
    second.write.mode("append").parquet(source)
    ingest_trades(spark, source, table_dir, ckpt)
    ingest_trades(spark, source, table_dir, ckpt)
    stored = spark.read.parquet(table_dir).withColumn(
        "arrived", F.date_format("ingested_at", "yyyy-MM-dd HH:mm:ss"))
    rows = {r.tx_hash: r for r in stored.collect()}
    assert len(rows) == 3 and stored.count() == 3
    assert rows[h(1)].arrived == "2024-01-01 10:00:05"
    assert str(rows[h(3)].day) == "2023-12-30"


def test_streaming_volume_survives_restart(spark, tmp_path):
    source, partials, ckpt = str(tmp_path / "in"), str(tmp_path / "p"), str(tmp_path / "ckpt")
    table(spark, "nft_trades", [trade(1, "2024-01-01T10:00:00", usd=2.0),
                                trade(1, "2024-01-01T10:00:00", usd=2.0),
                                trade(2, "2024-01-01T11:00:00", usd=None)]).write.parquet(source)
    first = {(r.platform, str(r.day)): (r.trades, r.usd_volume)
             for r in platform_volume(spark, source, partials, ckpt).collect()}
    assert first == {("lumen", "2024-01-01"): (2, 2.0)}
    table(spark, "nft_trades", [trade(3, "2024-01-01T12:00:00", "2024-01-04T12:00:00", usd=3.0),
                                trade(4, "2024-01-02T12:00:00", usd=None, platform="quartz")]) \
        .write.mode("append").parquet(source)
    again = {(r.platform, str(r.day)): (r.trades, r.usd_volume)
             for r in platform_volume(spark, source, partials, ckpt).collect()}
    assert again == {("lumen", "2024-01-01"): (3, 5.0), ("quartz", "2024-01-02"): (1, None)}
    rerun = {(r.platform, str(r.day)): (r.trades, r.usd_volume)
             for r in platform_volume(spark, source, partials, ckpt).collect()}
    assert rerun == again


def test_volume_counts_very_late_rows_and_repairs_after_a_stop(spark, tmp_path):
    source, folder, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    table(spark, "nft_trades", [trade(1, "2024-01-20T10:00:00")]).write.parquet(source)
    platform_volume(spark, source, folder, ckpt)
    late = table(spark, "nft_trades", [trade(2, "2024-01-02T10:00:00", "2024-01-20T11:00:00", usd=4.0)])
    # As if a first attempt at the batch had stopped between the merge and the totals.
    merge_batch(late, f"{folder}/trades")
    late.write.mode("append").parquet(source)
    found = {str(r.day): (r.trades, r.usd_volume) for r in platform_volume(spark, source, folder, ckpt).collect()}
    assert found == {"2024-01-20": (1, 1.0), "2024-01-02": (1, 4.0)}


def test_an_earlier_daily_run_stays_readable(spark, sf0001):
    earlier = wash.wash_trades_incremental(spark, sf0001, as_of="2022-07-15T00:00:00+00:00")
    n = earlier.count()
    wash.wash_trades_incremental(spark, sf0001)
    assert earlier.count() == n > 0


def test_incremental_audit_is_the_union_and_reruns_to_the_same_table(spark, sf001):
    first = wash.wash_trades_incremental(spark, sf001)
    n = first.count()
    expected = wash.wash_trades_lumen(spark, sf001).count() + wash.wash_trades_quartz(spark, sf001).count()
    assert n == expected
    again = wash.wash_trades_incremental(spark, sf001)
    assert again.count() == n
    assert again.groupBy("platform").count().count() == 2
