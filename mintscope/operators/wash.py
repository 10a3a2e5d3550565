"""Wash-trading rules and the flagging of venue trades.

Each rule is an aggregate keyed so that joining it back to the trades cannot
repeat a trade. The aggregates are far smaller than the trades, so adaptive
execution broadcasts them at run time and the trades are not shuffled again.

Rule tags, in the order they are listed on a flagged trade:

* ``mt`` -- an ERC-721 token sold at least three times on one day
* ``sb`` -- two wallets trading with each other in three transactions on one day
* ``lv`` -- a collection with under 100 USD of baseline-market volume
* ``hp`` -- a zero-royalty collection traded above ten times its top baseline price
* ``wf`` -- buyer and seller linked through their first funder
* ``mn`` -- a listed collection, wallet or token id (off unless lists are given)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.functions import day_of
from mintscope.operators.changelog import latest_values
from mintscope.operators.funding import exclude_listed, labelled
from mintscope.operators.graph import connected_components
from mintscope.operators.trades import BASELINE_PLATFORMS, pair_key, trades_of_standard
from mintscope.sources.catalog import snapshot

RULES = ("mt", "sb", "lv", "hp", "wf", "mn")


def repeat_token_sales(erc721_trades: DataFrame, min_sales: int = 3) -> DataFrame:
    """Rule mt: (day, collection, token) groups with at least ``min_sales`` rows."""
    return (erc721_trades
            .groupBy(day_of(F.col("block_time")).alias("day"), "nft_contract_address", "nft_token_id")
            .agg(F.count(F.lit(1)).alias("sales"))
            .where(F.col("sales") >= min_sales))


def repeat_pair_sales(trades: DataFrame, labels: DataFrame, min_txs: int = 3) -> DataFrame:
    """Rule sb: (day, unordered wallet pair) groups with at least ``min_txs``
    distinct transactions. Trades bought by a labelled aggregator are left
    out of the count (but are still flagged when their pair qualifies)."""
    known = trades.where(F.col("buyer").isNotNull() & F.col("seller").isNotNull())
    counted = exclude_listed(known, "buyer", labelled(labels, ("aggregator",)))
    a, b = pair_key(F.col("buyer"), F.col("seller"))
    return (counted
            .groupBy(day_of(F.col("block_time")).alias("day"), a.alias("wallet_a"), b.alias("wallet_b"))
            .agg(F.count_distinct("tx_hash").alias("txs"))
            .where(F.col("txs") >= min_txs))


def _traded_collections(trades: DataFrame) -> DataFrame:
    return trades.select("nft_contract_address").distinct()


def baseline_trades(window: DataFrame, platforms=BASELINE_PLATFORMS) -> DataFrame:
    """Window trades of the baseline market."""
    return window.where(F.col("platform").isin(*platforms))


def low_volume_collections(venue_trades: DataFrame, baseline: DataFrame, max_usd: float = 100.0,
                           missing_as_zero: bool = False) -> DataFrame:
    """Rule lv: traded collections whose baseline USD volume is below ``max_usd``.

    A collection with no baseline rows, or only NULL USD, has a NULL sum and
    is not listed, unless ``missing_as_zero`` counts it as 0.
    """
    volume = (baseline.groupBy("nft_contract_address")
              .agg(F.sum("usd_amount").alias("baseline_usd")))
    out = _traded_collections(venue_trades).join(volume, "nft_contract_address", "left")
    if missing_as_zero:
        out = out.withColumn("baseline_usd", F.coalesce("baseline_usd", F.lit(0.0)))
    return out.where(F.col("baseline_usd") < max_usd)


def latest_royalties(updates: DataFrame) -> DataFrame:
    """Current fee of each collection: its update with the latest time, ties to
    the largest transaction hash, then the largest log index."""
    log = updates.select("collection", "block_time", "tx_hash", "log_index", "fee")
    return latest_values(log, ["collection"], ["block_time", "tx_hash", "log_index"]).select(
        "collection", "fee", "block_time")


def high_price_cutoffs(venue_trades: DataFrame, baseline: DataFrame, royalties: DataFrame,
                       multiple: float = 10.0) -> DataFrame:
    """Rule hp: for traded collections whose latest royalty is zero, a USD cutoff
    of ``multiple`` times the top baseline trade. Collections without royalty
    rows or without baseline USD get no cutoff."""
    top = (baseline.groupBy("nft_contract_address")
           .agg(F.max("usd_amount").alias("_top"))
           .where(F.col("_top").isNotNull()))
    zero_fee = (royalties.where(F.col("fee") == 0)
                .select(F.col("collection").alias("nft_contract_address")))
    return (_traded_collections(venue_trades)
            .join(zero_fee, "nft_contract_address", "left_semi")
            .join(top, "nft_contract_address")
            .select("nft_contract_address", (F.col("_top") * multiple).alias("cutoff_usd")))


def funding_links(venue_trades: DataFrame, funders: DataFrame) -> DataFrame:
    """Rule wf: distinct (buyer, seller) pairs sharing a first funder, or where
    one first funded the other. A wallet without a funder matches nothing."""
    pairs = (venue_trades.where(F.col("buyer").isNotNull() & F.col("seller").isNotNull())
             .select("buyer", "seller").distinct())
    fb = funders.select(F.col("wallet").alias("buyer"), F.col("funder").alias("_fb"))
    fs = funders.select(F.col("wallet").alias("seller"), F.col("funder").alias("_fs"))
    linked = (pairs.join(fb, "buyer", "left").join(fs, "seller", "left")
              .where((F.col("_fb") == F.col("_fs")) | (F.col("_fb") == F.col("seller"))
                     | (F.col("_fs") == F.col("buyer"))))
    return linked.select("buyer", "seller").distinct()


def blocklist_hits(venue_trades: DataFrame, collections=(), wallets=(), token_ids=()) -> DataFrame:
    """Rule mn: the collection, buyer, seller or token id (in any collection) is
    listed. Repeated list entries change nothing and NULL parties match
    nothing. The lists are given by the caller, so they are small and the
    test is a set membership evaluated in place."""
    cols = _set(collections)
    wal = _set(wallets)
    ids = sorted({str(t) for t in token_ids})
    hit = F.lit(False)
    if cols:
        hit = hit | F.col("nft_contract_address").isin(*cols)
    if wal:
        hit = hit | F.col("buyer").isin(*wal) | F.col("seller").isin(*wal)
    if ids:
        hit = hit | F.col("nft_token_id").isin(*ids)
    return venue_trades.withColumn("mn_filter", F.coalesce(hit, F.lit(False)))


def _set(values) -> list[bytes]:
    out = set()
    for v in values:
        if isinstance(v, str):
            v = bytes.fromhex(v[2:] if v.lower().startswith("0x") else v)
        out.add(bytes(v))
    return sorted(out)


def flag_trades(priced: DataFrame, mt: DataFrame, sb: DataFrame, lv: DataFrame, hp: DataFrame,
                wf: DataFrame, with_blocklist: bool = False) -> DataFrame:
    """Keeps every trade and adds the six non-NULL rule flags, ``wash_filters``
    (the tags that hold, in rule order) and ``any_filter``.

    ``priced`` needs a ``day`` column and, when ``with_blocklist`` is set, an
    ``mn_filter`` column from ``blocklist_hits``.
    """
    a, b = pair_key(F.col("buyer"), F.col("seller"))
    t = priced.select("*", a.alias("_pa"), b.alias("_pb"))
    t = t.join(mt.select("day", "nft_contract_address", "nft_token_id", F.lit(True).alias("_mt")),
               ["day", "nft_contract_address", "nft_token_id"], "left")
    t = t.join(sb.select("day", F.col("wallet_a").alias("_pa"), F.col("wallet_b").alias("_pb"),
                         F.lit(True).alias("_sb")), ["day", "_pa", "_pb"], "left")
    t = t.join(lv.select("nft_contract_address", F.lit(True).alias("_lv")),
               "nft_contract_address", "left")
    t = t.join(hp.select("nft_contract_address", "cutoff_usd"), "nft_contract_address", "left")
    t = t.join(wf.select("buyer", "seller", F.lit(True).alias("_wf")), ["buyer", "seller"], "left")
    hits = {
        "mt": F.col("_mt"), "sb": F.col("_sb"), "lv": F.col("_lv"),
        "hp": F.col("usd_amount") > F.col("cutoff_usd"), "wf": F.col("_wf"),
        "mn": F.col("mn_filter") if with_blocklist else F.lit(False),
    }
    flags = {r: F.coalesce(hits[r], F.lit(False)) for r in RULES}
    tags = F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in RULES]))
    kept = [c for c in priced.columns if c != "mn_filter"]
    # One projection for all flags: each withColumn would analyse the whole
    # plan again.
    return t.select(*kept, *[flags[r].alias(f"{r}_filter") for r in RULES],
                    tags.alias("wash_filters"), (F.size(tags) > 0).alias("any_filter"))


WASH_COLUMNS = [
    "day", "block_time", "platform", "nft_contract_address", "nft_token_id", "tx_hash",
    "currency", "amount", "usd_price", "usd_amount", "buyer", "seller",
    "mt_filter", "sb_filter", "lv_filter", "hp_filter", "wf_filter", "mn_filter",
    "wash_filters", "any_filter",
]


def erc721_trades(trades: DataFrame, collections: DataFrame) -> DataFrame:
    """Trades in ERC-721 collections, the only ones rule mt counts."""
    return trades_of_standard(trades, collections, "erc721")


def trading_rings(flagged: DataFrame) -> DataFrame:
    """Wallets tied together by suspicious trades with each other, whatever the
    venue and direction and over any number of others.

    ``flagged`` are audited trades; those count where ``sb_filter`` or
    ``wf_filter`` holds. ``ring`` is the smallest wallet of the ring. Each wallet
    has its ring's ``ring_wallets``, ``ring_trades`` and their known value
    ``ring_usd``. A wallet that traded only with itself is a ring of one.
    """
    trades = flagged.where(F.col("sb_filter") | F.col("wf_filter")).select("buyer", "seller", "usd_amount")
    rings = snapshot(connected_components(trades, "buyer", "seller").withColumnRenamed("component", "ring"), columnar=True)
    # Trades are added up per wallet first, so a busy one is combined early.
    made = (trades.groupBy(F.col("buyer").alias("node")).agg(F.count(F.lit(1)).alias("trades"), F.sum("usd_amount").alias("usd")))
    totals = (rings.join(made, "node", "left").groupBy("ring")
              .agg(F.count(F.lit(1)).alias("ring_wallets"), F.sum("trades").alias("ring_trades"),
                   F.coalesce(F.sum("usd"), F.lit(0.0)).alias("ring_usd")))
    return rings.join(totals, "ring").select(F.col("node").alias("wallet"), "ring", "ring_wallets", "ring_trades", "ring_usd")
