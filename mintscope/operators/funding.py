"""Wallet funding: who first sent each wallet a transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.operators.graph import chain_ends
from mintscope.operators.joins import MAX_BROADCAST_KEYS, keep_matching, key_set, probe_keys
from mintscope.sources.catalog import snapshot

# Address label kinds whose senders are not counted as funders: trading
# aggregators and centralised exchanges pay out to anyone.
NOT_FUNDERS = ("aggregator", "exchange")


def labelled(labels: DataFrame, kinds) -> DataFrame:
    """Distinct addresses carrying any of the label ``kinds``."""
    return (labels.where(F.col("kind").isin(*kinds))
            .select("address").distinct())


def exclude_listed(df: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not among ``listed.address``. NULL survives.

    An anti join: rows are never repeated, whatever the lists hold. Lists of up to
    ``MAX_BROADCAST_KEYS`` addresses are broadcast after a count, so ``df`` is
    filtered as it is read, and a busy exchange's rows don't meet in one task.
    """
    return df.join(key_set(listed, "address"), F.col(column) == F.col("_key"), "left_anti")


def first_funders(transactions: DataFrame, labels: DataFrame, wallets: DataFrame | None = None,
                  excluded_kinds=NOT_FUNDERS,
                  max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Sender of each wallet's earliest inbound transaction over all history.

    Senders labelled with ``excluded_kinds`` are removed before ranking.
    Failed, zero-value and self-sent transactions count. Ties on time go to
    the smallest hash. With ``wallets`` only those recipients are looked up.

    The earliest row is found with a ``min`` over a (time, hash, sender)
    struct rather than a window: the aggregate combines map-side, so a
    recipient that receives a large share of all transactions does not land
    whole in one task. For the same reason the wallet filter comes first only
    when the wallets fit a broadcast (the transactions are then filtered as
    they are read); a larger wallet set is applied after the aggregation, to
    one row per recipient, since a shuffled filter would partition the
    transactions by recipient before they could be combined.
    """
    if wallets is None:
        return funding_state(transactions, labels, excluded_kinds).select(
            "wallet", "funder", "funded_at")
    keys, fits = probe_keys(wallets, "wallet", max_broadcast_keys)
    if fits:
        txs = keep_matching(transactions, "recipient", F.broadcast(keys))
        state = funding_state(txs, labels, excluded_kinds)
    else:
        state = keep_matching(funding_state(transactions, labels, excluded_kinds), "wallet", keys)
    return state.select("wallet", "funder", "funded_at")


def funding_state(transactions: DataFrame, labels: DataFrame,
                  excluded_kinds=NOT_FUNDERS) -> DataFrame:
    """First inbound transaction per recipient, kept with its hash so that
    later batches can be merged exactly: (wallet, funded_at, funding_tx,
    funder)."""
    txs = (transactions.where(F.col("recipient").isNotNull())
           .select("recipient", "sender", "block_time", "hash"))
    txs = exclude_listed(txs, "sender", labelled(labels, excluded_kinds))
    first = (txs.groupBy("recipient")
             .agg(F.min(F.struct("block_time", "hash", "sender")).alias("_first")))
    return first.select(F.col("recipient").alias("wallet"),
                        F.col("_first.block_time").alias("funded_at"),
                        F.col("_first.hash").alias("funding_tx"),
                        F.col("_first.sender").alias("funder"))


def merge_funding_state(state: DataFrame, new_transactions: DataFrame, labels: DataFrame,
                        excluded_kinds=NOT_FUNDERS) -> DataFrame:
    """Fold a batch of new transactions into a funding state.

    A wallet's first funder only changes when an earlier inbound
    transaction appears, so a daily job can keep the state table and read
    one day of transactions instead of all history. The result equals
    ``funding_state`` over all transactions, provided the excluded address
    lists have not changed since the state was built.
    """
    fresh = funding_state(new_transactions, labels, excluded_kinds)
    both = state.select("wallet", "funded_at", "funding_tx", "funder").unionByName(fresh)
    best = both.groupBy("wallet").agg(
        F.min(F.struct("funded_at", "funding_tx", "funder")).alias("_b"))
    return best.select("wallet", F.col("_b.funded_at").alias("funded_at"),
                       F.col("_b.funding_tx").alias("funding_tx"), F.col("_b.funder").alias("funder"))


def funding_roots(wallets: DataFrame, funders: DataFrame) -> DataFrame:
    """Where the money of each of ``wallets`` first came from.

    Follows ``funders`` (``wallet``, ``funder``) back from each wallet to the
    address without one, ``root``, over ``hops`` steps. If the chain runs into a
    cycle, ``in_cycle`` is true, ``root`` the cycle's smallest address and ``hops``
    the steps to the first address on it. ``root_wallets`` counts the given
    wallets with that root.
    """
    ends = chain_ends(funders.select(F.col("wallet").alias("node"), F.col("funder").alias("next")))
    found = snapshot(wallets.join(ends.withColumnRenamed("node", "wallet"), "wallet", "left").select(
        "wallet", F.coalesce("end", "wallet").alias("root"), F.coalesce("steps", F.lit(0)).alias("hops"),
        F.coalesce("in_cycle", F.lit(False)).alias("in_cycle")), columnar=True)
    sizes = found.groupBy("root").agg(F.count(F.lit(1)).alias("root_wallets"))
    return found.join(sizes, "root").select("wallet", "root", "hops", "in_cycle", "root_wallets")
