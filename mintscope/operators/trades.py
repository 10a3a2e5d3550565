"""Venue trades: time windows, token standards, currency scaling and USD prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintscope.functions import scaled_amount, ts_literal
from mintscope.functions.time import midnight_before

# Venues whose trades are audited for wash trading, and the platforms of the
# baseline market whose prices the rules compare against.
AUDITED_VENUES = ("lumen", "quartz")
BASELINE_PLATFORMS = ("harbor", "harbor_pro")


def recent_trades(trades: DataFrame, as_of, days: int = 30, platform: str | None = None,
                  until=None, distinct: bool = True) -> DataFrame:
    """Trades at or after midnight UTC ``days`` days before ``as_of``.

    There is no upper bound unless ``until`` is given (then rows strictly
    before it). Exactly repeated rows (replayed events) appear once unless
    ``distinct`` is off. The bounds are constants, so they reach the parquet
    scan as pushed filters.
    """
    out = trades.where(F.col("block_time") >= ts_literal(midnight_before(as_of, days)))
    if until is not None:
        out = out.where(F.col("block_time") < ts_literal(until))
    if platform is not None:
        out = out.where(F.col("platform") == platform)
    return out.dropDuplicates() if distinct else out


def trades_of_standard(trades: DataFrame, collections: DataFrame,
                       standard: str = "erc721") -> DataFrame:
    """Trades whose collection has token standard ``standard``.

    A semi join, so a trade appears at most once whatever the collection list
    holds; collections without a standard never match.
    """
    keys = (collections.where(F.col("erc_standard") == standard)
            .select(F.col("contract_address").alias("nft_contract_address")))
    return trades.join(keys, "nft_contract_address", "left_semi")


def with_currency(trades: DataFrame, tokens: DataFrame, raw: str = "original_amount",
                  currency: str = "currency_contract") -> DataFrame:
    """Adds ``amount`` (raw units scaled by the token's decimals) and
    ``currency`` (its symbol); both NULL when the token is not listed.

    The token list is small metadata; the planner broadcasts it when its
    file statistics say so and falls back to a shuffle join otherwise.
    """
    meta = tokens.select(F.col("contract_address").alias("_cur"),
                         F.col("symbol").alias("_symbol"),
                         F.col("decimals").alias("_decimals"))
    joined = trades.join(meta, F.col(currency) == F.col("_cur"), "left")
    return (joined
            .withColumn("amount", scaled_amount(F.col(raw), F.col("_decimals")))
            .withColumn("currency", F.col("_symbol"))
            .drop("_cur", "_symbol", "_decimals"))


def price_in_usd(trades: DataFrame, tokens: DataFrame, prices: DataFrame,
                 since: dt.datetime | None = None) -> DataFrame:
    """Values each trade in USD at the exact minute of the trade.

    ``usd_price`` is the price of the trade's currency for the minute that
    ``block_time`` falls in; a missing minute gives NULL and nothing is carried
    forward. ``usd_amount = amount * usd_price``. ``since`` bounds the price
    scan to the trades' window.
    """
    priced = with_currency(trades, tokens)
    p = prices
    if since is not None:
        p = p.where(F.col("minute") >= ts_literal(since))
    p = p.select(F.col("contract_address").alias("_pcur"), F.col("minute").alias("_minute"),
                 F.col("price").alias("usd_price"))
    minute = F.date_trunc("minute", F.col("block_time"))
    out = (priced.withColumn("_tminute", minute)
           .join(p, (F.col("currency_contract") == F.col("_pcur"))
                 & (F.col("_tminute") == F.col("_minute")), "left")
           .drop("_pcur", "_minute", "_tminute"))
    return out.withColumn("usd_amount", F.col("amount") * F.col("usd_price"))


def parties(trades: DataFrame) -> DataFrame:
    """Distinct non-NULL buyers and sellers as one ``wallet`` column."""
    return (trades.select(F.explode(F.array("buyer", "seller")).alias("wallet"))
            .where(F.col("wallet").isNotNull())
            .distinct())


def active_wallets(trades: DataFrame, venues=AUDITED_VENUES) -> DataFrame:
    """Distinct non-NULL buyers and sellers of trades on ``venues``."""
    return parties(trades.where(F.col("platform").isin(*venues)))


def pair_key(buyer: Column, seller: Column) -> tuple[Column, Column]:
    """The two parties as an unordered pair (smaller bytes first); NULL unless
    both are known, so that a one-sided trade never poses as a self-trade."""
    known = buyer.isNotNull() & seller.isNotNull()
    return (F.when(known, F.least(buyer, seller)), F.when(known, F.greatest(buyer, seller)))
