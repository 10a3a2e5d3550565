"""Marketplace reports: the enriched sales table and the daily, leaderboard
and feed reports built on it.

``market_trades`` pairs each payment event with its token event, prices it
in whole currency units, tags registry tokens with their project, name and
artist, and says whether the buyer (a listing) or the seller (a bid) sent
the transaction. It is published as the named table ``market_trades`` that
the reports read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.functions import registry_project
from mintscope.operators import market as mk
from mintscope.operators import registry as reg
from mintscope.operators.timeseries import fill_calendar, running_metrics
from mintscope.plans.registry import replayed_catalogs, strict_catalogs
from mintscope.session import use_utc
from mintscope.sources import Tables, publish_view, shared_table

STATS_START = "2022-06-20"
DEFAULT_END = "2022-07-31"
TOP_TRADES = 12
TOP_TRADERS = 30

MARKET_INPUTS = ("market_payments", "market_tokens", "chain_txs", "erc20_tokens", "nft_collections",
                 "decoded_calls")
MARKET_COLUMNS = ["block_time", "nft_contract_address", "nft_token_id", "price", "currency",
                  "buyer", "seller", "tx_hash", "platform", "project_name", "artist_name",
                  "token_id", "sale_type"]


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def enrich_sales(t: Tables, catalogs: DataFrame) -> DataFrame:
    """Payments with token, price, currency, platform, project and sale type."""
    regs = reg.registry_contracts(t.nft_collections)
    sales = mk.assemble_trades(t.market_payments, t.market_tokens)
    # Sale types first: the transaction lookup then probes only the paired
    # payments for their hashes, not the catalogs joined below.
    sales = mk.classify_sales(sales, t.chain_txs)
    sales = mk.scale_amounts(sales, t.erc20_tokens)
    sales = mk.tag_platform(sales, regs)
    sales = mk.split_token_ids(sales)
    sales = sales.withColumnRenamed("token_address", "nft_contract_address") \
                 .withColumnRenamed("token_id", "nft_token_id")
    sales = mk.attach_projects(sales, catalogs, t.nft_collections)
    edition_text = F.when(F.col("platform") != "", F.col("edition").cast("string"))
    return (sales.withColumn("currency", F.col("currency_text"))
            .withColumn("token_id", F.coalesce(edition_text, F.col("nft_token_id"))))


def market_trades(spark: SparkSession, root: str) -> DataFrame:
    """Enriched marketplace sales, repeated per matching catalog row as the
    replayed catalogs give them; stored once as ``market_trades``, which all
    reports read."""
    t = _tables(spark, root)
    return shared_table(spark, root, "market_trades", MARKET_INPUTS,
                        lambda: enrich_sales(t, replayed_catalogs(t)).select(*MARKET_COLUMNS))


def market_trades_strict(spark: SparkSession, root: str) -> DataFrame:
    """Enriched marketplace sales with one row per sale and token, using each
    project's own latest name and artist."""
    t = _tables(spark, root)
    out = enrich_sales(t, strict_catalogs(t)).select("trade_id", *MARKET_COLUMNS)
    return publish_view(out, "market_trades_strict")


def market_daily_stats(spark: SparkSession, root: str, start=STATS_START,
                       end=DEFAULT_END) -> DataFrame:
    """Daily volume and sale count on a gap-free calendar with running totals.

    Running totals add up the unfilled daily values, so they stay NULL until
    the first day with sales.
    """
    sales = market_trades(spark, root)
    days = fill_calendar(mk.daily_volume(sales), start, end)
    days = running_metrics(days, totals={"cumulative_volume": "volume", "cumulative_trades": "trades"})
    return days.select(
        "day",
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.col("trades"), F.lit(0)).cast("bigint").alias("trades"),
        "cumulative_volume",
        F.col("cumulative_trades").cast("bigint").alias("cumulative_trades"),
    ).orderBy(F.col("day").desc())


def _slug(name: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(F.regexp_replace(name, " - ", "-"), " ", "-"))


def market_top_trades(spark: SparkSession, root: str, k: int = TOP_TRADES) -> DataFrame:
    """The ``k`` highest-priced sales (NULL prices first) with artwork title,
    link slug and buyer display name."""
    t = _tables(spark, root)
    sales = market_trades(spark, root)
    top = sales.orderBy(F.col("price").desc_nulls_first(), F.col("tx_hash").asc(),
                        F.col("token_id").asc(), F.col("project_name").asc(),
                        F.col("artist_name").asc()).limit(k)
    named = mk.label_wallets(top, "buyer", mk.wallet_names(t.address_labels), "buyer_name",
                             head=4, gap="...")
    return named.select(
        F.concat_ws("", F.col("project_name"), F.lit(" #"), F.col("token_id")).alias("artwork"),
        _slug(F.col("project_name")).alias("slug"),
        "price", "currency", "artist_name", "buyer_name", "tx_hash", "block_time", "token_id",
    ).orderBy(F.col("price").desc_nulls_first(), "tx_hash", "token_id")


def trader_totals(spark: SparkSession, root: str) -> DataFrame:
    """Buy, sell and total volume and sale count of every wallet."""
    return mk.trader_totals(market_trades(spark, root))


def market_top_traders(spark: SparkSession, root: str, k: int = TOP_TRADERS) -> DataFrame:
    """The ``k`` wallets with the largest buy volume, with display names."""
    t = _tables(spark, root)
    totals = mk.trader_totals(market_trades(spark, root))
    top = totals.orderBy(F.col("buy_volume").desc(), F.col("wallet").asc()).limit(k)
    named = mk.label_wallets(top, "wallet", mk.wallet_names(t.address_labels), "collector",
                             head=4, gap="...")
    return named.select("wallet", "collector", "buy_volume", "sell_volume", "total_volume",
                        "trades").orderBy(F.col("buy_volume").desc(), "wallet")


def market_trade_feed(spark: SparkSession, root: str, newest_first: bool = False) -> DataFrame:
    """Every sale with buyer and seller display names.

    ``newest_first`` sorts the whole feed for display; it is off by default
    because a global sort of every sale is a full range shuffle that readers
    paging through the feed by time do not need.
    """
    t = _tables(spark, root)
    names = mk.wallet_names(t.address_labels)
    feed = mk.label_wallets(market_trades(spark, root), "buyer", names, "buyer_name")
    feed = mk.label_wallets(feed, "seller", names, "seller_name")
    feed = feed.select("block_time", "project_name", "artist_name", "token_id", "price",
                       "currency", "sale_type", "buyer", "seller", "buyer_name", "seller_name",
                       "platform", "tx_hash")
    return feed.orderBy(F.col("block_time").desc()) if newest_first else feed


def market_sales_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, volume and distinct buyers per registry project."""
    sales = market_trades(spark, root).where(F.col("platform") != "")
    return (sales.groupBy("platform", "project_name", "artist_name",
                          registry_project(F.col("nft_token_id")).alias("project"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("volume"),
                 F.count_distinct("buyer").alias("buyers"))
            .select("platform", "project", "project_name", "artist_name", "sales", "volume", "buyers"))


def label_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every marketplace buyer and seller."""
    t = _tables(spark, root)
    wallets = (t.market_payments.select(F.explode(F.array("buyer", "seller")).alias("wallet"))
               .where(F.col("wallet").isNotNull()).distinct())
    return mk.label_wallets(wallets, "wallet", mk.wallet_names(t.address_labels), "name").select(
        "wallet", "name")


def assemble_trades(spark: SparkSession, root: str) -> DataFrame:
    """Each payment event paired with its token event(s)."""
    t = _tables(spark, root)
    return mk.assemble_trades(t.market_payments, t.market_tokens)


def scale_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Payments in whole currency units with the currency symbol."""
    t = _tables(spark, root)
    return mk.scale_amounts(t.market_payments, t.erc20_tokens).select(
        "trade_id", F.col("price").alias("amount"), F.col("currency_text").alias("currency"))


def classify_sales(spark: SparkSession, root: str) -> DataFrame:
    """Listing, bid or unknown for every payment, from the transaction sender."""
    t = _tables(spark, root)
    return mk.classify_sales(t.market_payments, t.chain_txs).select("trade_id", "sale_type")


def tag_platform(spark: SparkSession, root: str) -> DataFrame:
    """The art-registry platform of each token event ('' for other contracts)."""
    t = _tables(spark, root)
    return mk.tag_platform(t.market_tokens, reg.registry_contracts(t.nft_collections)).select(
        "trade_id", "tx_hash", "token_address", "token_id", "platform")


def split_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Registry token ids split into project and edition numbers."""
    t = _tables(spark, root)
    tagged = mk.tag_platform(t.market_tokens, reg.registry_contracts(t.nft_collections))
    return mk.split_token_ids(tagged).select("trade_id", "token_id", "platform", "project_id", "edition")


def market_collection_floor(spark: SparkSession, root: str) -> DataFrame:
    """Per collection, day and currency, marketplace sales with the lowest and the
    median sale price."""
    t = _tables(spark, root)
    return mk.daily_floor(t.market_payments, t.market_tokens, t.erc20_tokens)
