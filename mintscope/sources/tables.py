"""Declared schemas of the chain tables and a reader bound to one folder.

Addresses are 20-byte binary, hashes 32-byte binary, raw token amounts
``decimal(38,0)`` and token ids decimal text (they run to 78 digits, wider
than any Spark number). Times are UTC instants.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW = T.DecimalType(38, 0)
BIN = T.BinaryType()
TS = T.TimestampType()
STR = T.StringType()
LONG = T.LongType()
BOOL = T.BooleanType()
PATH = T.ArrayType(T.IntegerType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "nft_trades": _schema(
        ("tx_hash", BIN), ("block_time", TS), ("platform", STR),
        ("nft_contract_address", BIN), ("nft_token_id", STR), ("buyer", BIN),
        ("seller", BIN), ("original_amount", RAW), ("currency_contract", BIN),
        ("usd_amount", T.DoubleType()), ("ingested_at", TS)),
    "market_payments": _schema(
        ("trade_id", LONG), ("block_time", TS), ("tx_hash", BIN), ("buyer", BIN),
        ("seller", BIN), ("cost", RAW), ("currency", BIN)),
    "market_tokens": _schema(
        ("trade_id", LONG), ("tx_hash", BIN), ("token_address", BIN), ("token_id", STR)),
    "chain_txs": _schema(
        ("hash", BIN), ("block_number", LONG), ("block_time", TS), ("sender", BIN),
        ("recipient", BIN), ("value", RAW), ("success", BOOL), ("data", BIN)),
    "call_traces": _schema(
        ("tx_hash", BIN), ("trace_address", PATH), ("sender", BIN), ("recipient", BIN),
        ("value", RAW), ("call_type", STR), ("success", BOOL), ("tx_success", BOOL)),
    "nft_transfers": _schema(
        ("tx_hash", BIN), ("block_time", TS), ("log_index", LONG),
        ("contract_address", BIN), ("sender", BIN), ("recipient", BIN), ("token_id", STR)),
    "decoded_calls": _schema(
        ("contract_address", BIN), ("method", STR), ("block_number", LONG),
        ("block_time", TS), ("tx_hash", BIN), ("trace_address", PATH), ("success", BOOL),
        ("project_id", LONG), ("text_arg", STR), ("nft_contract", BIN), ("pool", BIN),
        ("asset_recipient", BIN)),
    "royalty_updates": _schema(
        ("collection", BIN), ("fee", LONG), ("block_time", TS), ("block_number", LONG),
        ("tx_hash", BIN), ("log_index", LONG)),
    "address_labels": _schema(("address", BIN), ("kind", STR), ("label", STR)),
    "erc20_tokens": _schema(
        ("contract_address", BIN), ("symbol", STR), ("decimals", T.IntegerType())),
    "nft_collections": _schema(
        ("contract_address", BIN), ("name", STR), ("symbol", STR), ("erc_standard", STR)),
    "usd_prices": _schema(
        ("contract_address", BIN), ("minute", TS), ("price", T.DoubleType())),
}

# Columns each table always fills; a NULL there makes a row invalid on load.
REQUIRED: dict[str, tuple[str, ...]] = {
    "nft_trades": ("tx_hash", "block_time", "platform", "nft_contract_address",
                   "nft_token_id", "currency_contract", "ingested_at"),
    "market_payments": ("trade_id", "block_time", "tx_hash", "buyer", "seller", "cost", "currency"),
    "market_tokens": ("trade_id", "tx_hash", "token_address", "token_id"),
    "chain_txs": ("hash", "block_number", "block_time", "sender", "value", "success", "data"),
    "call_traces": ("tx_hash", "trace_address", "sender", "recipient", "value", "call_type",
                    "success", "tx_success"),
    "nft_transfers": ("tx_hash", "block_time", "log_index", "contract_address", "sender",
                      "recipient", "token_id"),
    "decoded_calls": ("contract_address", "method", "block_number", "block_time", "tx_hash",
                      "trace_address", "success"),
    "royalty_updates": ("collection", "fee", "block_time", "block_number", "tx_hash", "log_index"),
    "address_labels": ("address", "kind", "label"),
    "erc20_tokens": ("contract_address", "decimals"),
    "nft_collections": ("contract_address", "symbol"),
    "usd_prices": ("contract_address", "minute", "price"),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` (a file or a folder of files) with its
    declared schema, so that column pruning and filters reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """The chain tables of one folder, read lazily and at most once each."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
