"""Reports on single NFTs: resales and their profit, present and past holders,
what holders own, and whether sold tokens were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mintscope.operators import tokens
from mintscope.session import use_utc
from mintscope.sources import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def resale_profits(spark: SparkSession, root: str) -> DataFrame:
    """Every resale of an NFT on any venue with what its seller had paid, the two
    times and the profit in USD (NULL if a price is unknown)."""
    t = _tables(spark, root)
    return tokens.resales(tokens.priced_token_trades(t.nft_trades, t.nft_collections, t.erc20_tokens, t.usd_prices))


def market_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Weekly price index of the whole market from what the same tokens fetched at
    successive sales, so that a changing mix of tokens doesn't move it."""
    return tokens.price_index(resale_profits(spark, root))


def token_circles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of wallets among which one NFT was sold round in a circle, on any
    venues, with the volume made that way."""
    t = _tables(spark, root)
    return tokens.sale_circles(tokens.priced_token_trades(t.nft_trades, t.nft_collections, t.erc20_tokens, t.usd_prices))


def collection_holders(spark: SparkSession, root: str) -> DataFrame:
    """Per collection, its tokens, their distinct holders and the largest holding,
    replayed from all transfers; burnt tokens don't count."""
    t = _tables(spark, root)
    return tokens.holder_counts(tokens.present_holders(tokens.token_transfers(t.nft_transfers, t.nft_collections)))


def ownership_history(spark: SparkSession, root: str) -> DataFrame:
    """Who held each NFT from when until when."""
    t = _tables(spark, root)
    return tokens.holdings(tokens.token_transfers(t.nft_transfers, t.nft_collections))


def wallet_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """What every holder owns now and its worth at each token's latest known price."""
    t = _tables(spark, root)
    priced = tokens.price_in_usd(t.nft_trades, t.erc20_tokens, t.usd_prices)
    return tokens.portfolios(tokens.present_holders(tokens.token_transfers(t.nft_transfers, t.nft_collections)),
                             tokens.latest_values_usd(priced))


def trade_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Every venue trade with what became of its token in the same transaction:
    ``delivered``, ``diverted`` or ``missing``."""
    t = _tables(spark, root)
    return tokens.settlement(tokens.distinct_trades(t.nft_trades), t.nft_transfers)
