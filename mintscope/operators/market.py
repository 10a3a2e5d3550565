"""Marketplace sales: pairing payment and token events, pricing, registry
projects, sale types, wallet names and per-wallet totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.functions import bytes_text, registry_edition, registry_project, scaled_amount, short_address
from mintscope.operators.joins import keep_matching
from mintscope.operators.ordering import number_rows

# Decimals assumed for a payment currency missing from the token list.
DEFAULT_DECIMALS = 18
REVERSE_NAME = "ens name reverse"


def assemble_trades(payments: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each payment with its token event(s) on (tx_hash, trade_id); a payment
    without one keeps a single row with NULL token columns."""
    return (payments.join(tokens.select("tx_hash", "trade_id", "token_address", "token_id"),
                          ["tx_hash", "trade_id"], "left")
            .select("trade_id", "block_time", "tx_hash", "buyer", "seller", "cost", "currency",
                    "token_address", "token_id"))


def scale_amounts(payments: DataFrame, tokens: DataFrame,
                  default_decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Adds ``price`` (cost in whole units) and ``currency_text`` (the symbol, or
    the address as ``\\x`` hex text when the currency is not listed)."""
    meta = tokens.select(F.col("contract_address").alias("_cur"), F.col("symbol").alias("_symbol"),
                         F.col("decimals").alias("_decimals"), F.lit(True).alias("_listed"))
    j = payments.join(meta, F.col("currency") == F.col("_cur"), "left")
    decimals = F.coalesce(F.col("_decimals"), F.lit(default_decimals))
    text = F.when(F.col("_listed"), F.col("_symbol")).otherwise(bytes_text(F.col("currency")))
    return (j.withColumn("price", scaled_amount(F.col("cost"), decimals))
            .withColumn("currency_text", text)
            .drop("_cur", "_symbol", "_decimals", "_listed"))


def tag_platform(trades: DataFrame, registries: DataFrame, column: str = "token_address") -> DataFrame:
    """Adds ``platform``: the registry whose contract minted the token, else ''."""
    reg = registries.select(F.col("contract_address").alias("_reg"), F.col("platform").alias("_platform"))
    return (trades.join(reg, F.col(column) == F.col("_reg"), "left")
            .withColumn("platform", F.coalesce(F.col("_platform"), F.lit("")))
            .drop("_reg", "_platform"))


def split_token_ids(trades: DataFrame, column: str = "token_id") -> DataFrame:
    """On registry platforms, ``project_id = id div 10^6`` and
    ``edition = id mod 10^6`` computed on the digits; elsewhere both NULL."""
    on_registry = F.col("platform") != ""
    return (trades.withColumn("project_id", F.when(on_registry, registry_project(F.col(column))))
            .withColumn("edition", F.when(on_registry, registry_edition(F.col(column)))))


def classify_sales(trades: DataFrame, transactions: DataFrame) -> DataFrame:
    """Adds ``sale_type``: 'Listing' when the buyer sent the transaction, else
    'Bid' when the seller did, else '' (also when the transaction is missing).

    Only (hash, sender) of the transactions is read, and the transactions
    are first cut to the sales' hashes (``keep_matching``), so a chain-wide
    transaction table is not shuffled to find a few senders.
    """
    senders = keep_matching(
        transactions.select(F.col("hash").alias("_hash"), F.col("sender").alias("_sender")),
        "_hash", trades, "tx_hash")
    j = trades.join(senders, F.col("tx_hash") == F.col("_hash"), "left")
    kind = (F.when(F.col("_sender") == F.col("buyer"), F.lit("Listing"))
            .when(F.col("_sender") == F.col("seller"), F.lit("Bid"))
            .otherwise(F.lit("")))
    return j.withColumn("sale_type", kind).drop("_hash", "_sender")


def attach_projects(trades: DataFrame, catalogs: DataFrame, collections: DataFrame) -> DataFrame:
    """Project name and artist from the token's registry catalog, repeated per
    matching catalog row; failing that, the collection's name (or NULL) and
    artist ''."""
    cat = catalogs.select(F.col("platform").alias("_cp"), F.col("project_id").alias("_cid"),
                          F.col("project_name").alias("_cname"), F.col("artist_name").alias("_cartist"))
    names = collections.select(F.col("contract_address").alias("_coll"), F.col("name").alias("_collname"))
    j = (trades.join(cat, (F.col("platform") == F.col("_cp")) & (F.col("project_id") == F.col("_cid")), "left")
         .join(names, F.col("nft_contract_address") == F.col("_coll"), "left"))
    return (j.withColumn("project_name", F.coalesce(F.col("_cname"), F.col("_collname")))
            .withColumn("artist_name", F.coalesce(F.col("_cartist"), F.lit("")))
            .drop("_cp", "_cid", "_cname", "_cartist", "_coll", "_collname"))


def wallet_names(labels: DataFrame, kind: str = REVERSE_NAME) -> DataFrame:
    """One display label per address: the smallest label of ``kind``."""
    return (labels.where(F.col("kind") == kind)
            .groupBy(F.col("address").alias("_addr")).agg(F.min("label").alias("_label")))


def label_wallets(df: DataFrame, column: str, names: DataFrame, alias: str,
                  head: int = 3, gap: str = "..") -> DataFrame:
    """Adds ``alias``: the address's display label, else its short hex form."""
    j = df.join(names, F.col(column) == F.col("_addr"), "left")
    return (j.withColumn(alias, F.coalesce(F.col("_label"), short_address(F.col(column), head, gap)))
            .drop("_addr", "_label"))


def trader_totals(trades: DataFrame) -> DataFrame:
    """Buy, sell and total volume and trade count per wallet.

    Each sale is split into a buyer row and a seller row and aggregated once
    by wallet, so a self-trade counts twice and the aggregation combines
    map-side however busy a wallet is. NULL prices add nothing; NULL wallets
    are left out.
    """
    sides = trades.select(F.explode(F.array(
        F.struct(F.col("buyer").alias("wallet"), F.col("price").alias("buy"), F.lit(None).cast("double").alias("sell")),
        F.struct(F.col("seller").alias("wallet"), F.lit(None).cast("double").alias("buy"), F.col("price").alias("sell")),
    )).alias("_s")).select("_s.*").where(F.col("wallet").isNotNull())
    agg = sides.groupBy("wallet").agg(
        F.coalesce(F.sum("buy"), F.lit(0.0)).alias("buy_volume"),
        F.coalesce(F.sum("sell"), F.lit(0.0)).alias("sell_volume"),
        F.count(F.lit(1)).alias("trades"))
    return agg.select("wallet", "buy_volume", "sell_volume",
                      (F.col("buy_volume") + F.col("sell_volume")).alias("total_volume"), "trades")


def daily_volume(trades: DataFrame) -> DataFrame:
    """Sum of price and number of sales per UTC day (currencies mixed)."""
    return (trades.groupBy(F.to_date("block_time").alias("day"))
            .agg(F.sum("price").alias("volume"), F.count(F.lit(1)).alias("trades")))


def daily_floor(payments: DataFrame, tokens: DataFrame, currencies: DataFrame) -> DataFrame:
    """Sales with lowest and median price per collection, UTC day and currency.

    A payment counts once for every collection among its token events, with its
    whole price. The median is exact: sales are put in order of price over many
    tasks (``number_rows``), so a collection with most of a day's sales is never
    sorted, or its prices held, in one.
    """
    sold = tokens.select("tx_hash", "trade_id", F.col("token_address").alias("nft_contract_address")).distinct()
    sales = scale_amounts(payments.join(sold, ["tx_hash", "trade_id"]), currencies).select(
        "nft_contract_address", F.to_date("block_time").alias("day"), F.col("currency").alias("currency_contract"),
        F.col("currency_text").alias("currency"), "price")
    group = ["nft_contract_address", "day", "currency_contract"]
    placed = number_rows(sales, group, ["price"], "place", size="sales")
    middle = (2 * F.col("place")).between(F.col("sales"), F.col("sales") + 2)  # one row, or two if even
    return placed.groupBy(*group).agg(
        F.min("currency").alias("currency"), F.count(F.lit(1)).alias("sales"), F.min("price").alias("floor_price"),
        F.avg(F.when(middle, F.col("price"))).alias("median_price"))
