"""Single NFTs over time: who held them, what their sellers had paid, and what
they are worth."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintscope.functions import ZERO_ADDRESS
from mintscope.operators.graph import circles
from mintscope.operators.trades import price_in_usd, trades_of_standard

TOKEN = ["nft_contract_address", "nft_token_id"]


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Trades once, however often they arrived."""
    return trades.dropDuplicates([c for c in trades.columns if c != "ingested_at"])


def priced_token_trades(trades: DataFrame, collections: DataFrame, currencies: DataFrame,
                        prices: DataFrame) -> DataFrame:
    """Trades of unique tokens (ERC-721), each once, with ``usd_amount`` at their minute."""
    return price_in_usd(distinct_trades(trades_of_standard(trades, collections)), currencies, prices).select(
        *TOKEN, "block_time", "tx_hash", "buyer", "seller", "usd_amount")


def resales(trades: DataFrame) -> DataFrame:
    """Every sale with the purchase by which its seller had got the token.

    That is the seller's latest purchase of the token strictly before the sale;
    of several at that time, the one with the largest hash, then the highest
    price. A sale has no row if there was none, or if the seller sold the token in
    between. NULL parties match nothing.

    A trade is an event for its buyer and one for its seller. Events are put in
    order per token and wallet, so that a token traded very often is dealt over
    its wallets.
    """
    side = F.explode(F.array(F.struct(F.col("buyer").alias("wallet"), F.lit(True).alias("bought")),
                             F.struct(F.col("seller").alias("wallet"), F.lit(False).alias("bought"))))
    events = (trades.select(*TOKEN, "block_time", "tx_hash", "usd_amount", side.alias("side"))
              .select("*", "side.*").where("wallet is not null"))
    before = (Window.partitionBy(*TOKEN, "wallet").orderBy(F.unix_micros("block_time"))
              .rangeBetween(Window.unboundedPreceding, -1))
    bought = F.max(F.when(F.col("bought"), F.struct("block_time", "tx_hash", "usd_amount"))).over(before)
    sold = F.max(F.when(~F.col("bought"), F.col("block_time"))).over(before)
    return (events.withColumn("buy", bought).withColumn("sold_before", sold)
            .where(~F.col("bought") & F.col("buy").isNotNull()
                   & (F.col("sold_before").isNull() | (F.col("sold_before") <= F.col("buy.block_time"))))
            .select(*TOKEN, F.col("wallet").alias("seller"), F.col("buy.block_time").alias("bought_at"),
                    F.col("block_time").alias("sold_at"), F.col("buy.tx_hash").alias("buy_tx"),
                    F.col("tx_hash").alias("sale_tx"), F.col("buy.usd_amount").alias("bought_usd"),
                    F.col("usd_amount").alias("sold_usd"),
                    (F.col("usd_amount") - F.col("buy.usd_amount")).alias("profit_usd")))


def token_transfers(transfers: DataFrame, collections: DataFrame) -> DataFrame:
    """Transfers of unique tokens (ERC-721)."""
    named = transfers.select(F.col("contract_address").alias("nft_contract_address"),
                             F.col("token_id").alias("nft_token_id"), "block_time", "log_index", "tx_hash", "recipient")
    return trades_of_standard(named, collections)


def present_holders(transfers: DataFrame) -> DataFrame:
    """``holder`` of every token that isn't burnt: the recipient of its latest
    transfer (by time, log index, hash and recipient). Each token is reduced
    before it is shuffled, so busy tokens and repeated rows cost nothing."""
    last = transfers.groupBy(*TOKEN).agg(
        F.max(F.struct("block_time", "log_index", "tx_hash", "recipient")).alias("last"))
    return last.select(*TOKEN, F.col("last.recipient").alias("holder")).where(F.col("holder") != F.lit(ZERO_ADDRESS))


def holder_counts(holders: DataFrame) -> DataFrame:
    """Tokens, holders and the largest holding of every collection."""
    return (holders.groupBy("nft_contract_address", "holder").agg(F.count(F.lit(1)).alias("held"))
            .groupBy("nft_contract_address").agg(F.sum("held").alias("tokens"), F.count(F.lit(1)).alias("holders"),
                                                 F.max("held").alias("largest_holding")))


def holdings(transfers: DataFrame) -> DataFrame:
    """One row per unbroken holding of a token, from the transfer that began it
    to the next one to another address (NULL if there is none).

    Transfers are in the order of ``present_holders``. One to the present holder,
    such as a repeated row, begins nothing; one to the zero address ends the
    holding before it.
    """
    order = Window.partitionBy(*TOKEN).orderBy("block_time", "log_index", "tx_hash", "recipient")
    began = (transfers.withColumn("previous", F.lag("recipient").over(order))
             .where(~F.col("recipient").eqNullSafe(F.col("previous"))))
    return (began.withColumn("held_until", F.lead("block_time").over(order))
            .where(F.col("recipient") != F.lit(ZERO_ADDRESS))
            .select(*TOKEN, F.col("recipient").alias("holder"), F.col("block_time").alias("held_from"), "held_until"))


def latest_values_usd(trades: DataFrame) -> DataFrame:
    """``value_usd`` of every token ever sold at a known price: that of its latest
    such sale, of several at that time the highest."""
    last = (trades.where("usd_amount is not null").groupBy(*TOKEN)
            .agg(F.max(F.struct("block_time", "usd_amount")).alias("last")))
    return last.select(*TOKEN, F.col("last.usd_amount").alias("value_usd"))


def portfolios(holders: DataFrame, values: DataFrame) -> DataFrame:
    """Tokens, collections and known value of every holder.

    Counted per holder and collection first, so that a pool or market contract
    that holds very many tokens is combined before it is shuffled."""
    per_collection = (holders.join(values, TOKEN, "left").groupBy("holder", "nft_contract_address")
                      .agg(F.count(F.lit(1)).alias("tokens"), F.count("value_usd").alias("valued_tokens"),
                           F.sum("value_usd").alias("value_usd")))
    return (per_collection.groupBy(F.col("holder").alias("wallet"))
            .agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("collections"),
                 F.sum("valued_tokens").alias("valued_tokens"),
                 F.coalesce(F.sum("value_usd"), F.lit(0.0)).alias("value_usd")))


def settlement(trades: DataFrame, transfers: DataFrame) -> DataFrame:
    """``status`` of every trade by the transfers of its token in its transaction.

    ``missing`` if there are none, ``delivered`` if they lead from the seller to
    the buyer, over any addresses between and in any order, else ``diverted``. A
    NULL party is never reached. The transfers of one token in one transaction
    are few, as a transaction's size is bounded, and are held as an array.
    """
    moves = (transfers.groupBy("tx_hash", F.col("contract_address").alias("nft_contract_address"),
                               F.col("token_id").alias("nft_token_id"))
             .agg(F.collect_set(F.struct("sender", "recipient")).alias("moves")))

    def onward(reached):
        """``reached`` and all addresses one transfer further."""
        next_moves = F.filter("moves", lambda m: F.array_contains(reached, m["sender"]))
        return F.array_union(reached, F.transform(next_moves, lambda m: m["recipient"]))

    first = F.transform(F.filter("moves", lambda m: m["sender"] == F.col("seller")), lambda m: m["recipient"])
    reached = F.aggregate("moves", first, lambda held, _: onward(held))
    status = (F.when(F.col("moves").isNull(), "missing")
              .when(F.coalesce(F.array_contains(reached, F.col("buyer")), F.lit(False)), "delivered").otherwise("diverted"))
    return (trades.join(moves, ["tx_hash", *TOKEN], "left")
            .select("tx_hash", "block_time", "platform", *TOKEN, "buyer", "seller", status.alias("status")))


def sale_circles(trades: DataFrame) -> DataFrame:
    """Wallets among which a token was sold round in a circle, one row per token
    and circle: its smallest wallet, its wallets and sales, the times of the first
    and last of these, and their USD volume (0 if no price is known).

    The order of the sales in time doesn't matter. A single wallet is a circle if
    it sold the token to itself. Trades with a NULL party are ignored.
    """
    trades = trades.where("seller is not null and buyer is not null")
    ends = trades.select(F.struct(*TOKEN, F.col("seller").alias("wallet")).alias("a"),
                         F.struct(*TOKEN, F.col("buyer").alias("wallet")).alias("b"))
    found = circles(ends).select("node.*", F.col("circle.wallet").alias("circle"))
    sizes = found.groupBy(*TOKEN, "circle").agg(F.count(F.lit(1)).alias("wallets"))
    inside = (trades.join(found.withColumnRenamed("wallet", "seller"), [*TOKEN, "seller"])
              .join(found.withColumnsRenamed({"wallet": "buyer", "circle": "to"}), [*TOKEN, "buyer"])
              .where(F.col("circle") == F.col("to")))
    volumes = inside.groupBy(*TOKEN, "circle").agg(
        F.count(F.lit(1)).alias("sales"), F.min("block_time").alias("first_sale"), F.max("block_time").alias("last_sale"),
        F.coalesce(F.sum("usd_amount"), F.lit(0.0)).alias("usd_volume"))
    return sizes.join(volumes, [*TOKEN, "circle"]).select(
        *TOKEN, "circle", "wallets", "sales", "first_sale", "last_sale", "usd_volume")


def price_index(resold: DataFrame) -> DataFrame:
    """Weekly price level of the market from resales (see ``resales``): 100 in the
    first week.

    The levels fit the logarithms of all price ratios with the least sum of squared
    errors. Resales within one week, and those without two prices above 0, say
    nothing. A week that no chain of resales connects with the first one has no
    level. ``resales`` counts those that begin or end in the week.

    Resales are summed per pair of weeks, so what is solved here grows with the
    calendar only.
    """
    week = {name: F.to_date(F.date_trunc("week", name)) for name in ("bought_at", "sold_at")}
    pairs = (resold.where("bought_usd > 0 and sold_usd > 0")
             .select(week["bought_at"].alias("bought"), week["sold_at"].alias("sold"),
                     (F.log("sold_usd") - F.log("bought_usd")).alias("growth"))
             .where("bought <> sold").groupBy("bought", "sold")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("growth").alias("growth")).collect())
    times: dict = defaultdict(int)
    near: dict = defaultdict(set)
    for p in pairs:
        for one, other in ((p.bought, p.sold), (p.sold, p.bought)):
            times[one] += p.n
            near[one].add(other)
    weeks = sorted(times)
    linked = weeks[:1]
    seen = set(linked)
    for one in linked:
        linked.extend(near[one] - seen)
        seen |= near[one]
    # Normal equations of the fit, without the first week, whose level is 0.
    place = {w: i for i, w in enumerate(sorted(linked))}
    weights, growth = np.zeros((len(place), len(place))), np.zeros(len(place))
    for p in pairs:
        if p.bought in place:
            i, j = place[p.bought], place[p.sold]
            weights[[i, j], [i, j]] += p.n
            weights[[i, j], [j, i]] -= p.n
            growth[[i, j]] += -p.growth, p.growth
    levels = [0.0, *np.linalg.solve(weights[1:, 1:], growth[1:])]
    rows = [(w, 100 * math.exp(levels[place[w]]) if w in place else None, times[w]) for w in weeks]
    return resold.sparkSession.createDataFrame(rows, "week date, price_index double, resales long")
