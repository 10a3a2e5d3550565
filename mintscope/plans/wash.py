"""Wash-trading audit of the two audited venues.

Every recent trade of a venue is valued in USD and checked against six
rules; the result keeps every trade and lists the rules that fired. The
jobs below expose each step on its own as well, so that a rule can be
inspected or tuned without running the whole audit.

All windows start at midnight UTC ``WINDOW_DAYS`` days before ``as_of`` and,
by default have no upper bound (``wash_trades_replay``
closes them for a past date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.functions import day_of
from mintscope.functions.time import as_utc, midnight_before
from mintscope.operators import funding, trades as tr, wash as rules
from mintscope.session import table_path, use_utc
from mintscope.sources import (SCHEMAS, Tables, maintained_table, read_days, replace_since, shared_table,
                               snapshot)

DEFAULT_AS_OF = "2022-08-01T00:00:00+00:00"
WINDOW_DAYS = 30

FUNDER_INPUTS = ("nft_trades", "chain_txs", "address_labels")
AUDIT_INPUTS = (*FUNDER_INPUTS, "nft_collections", "royalty_updates", "erc20_tokens", "usd_prices")

TRADE_COLUMNS = ["tx_hash", "block_time", "platform", "nft_contract_address", "nft_token_id",
                 "buyer", "seller", "original_amount", "currency_contract", "usd_amount",
                 "ingested_at"]


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def trade_window(t: Tables, as_of=DEFAULT_AS_OF, until=None, days: int = WINDOW_DAYS,
                 distinct: bool = True) -> DataFrame:
    """Trades of the audit window; replayed rows once when ``distinct``.

    Results that do not change when a row repeats (distinct wallets, distinct
    pairs, maxima, distinct transaction counts) read the window with
    ``distinct=False``: a full-row deduplication needs every column, so
    skipping it lets the scan read only the columns those results use.
    """
    return tr.recent_trades(t.nft_trades, as_of, days, until=until, distinct=distinct)


def audited_trades(t: Tables, as_of=DEFAULT_AS_OF, until=None) -> DataFrame:
    """The deduplicated window trades of the audited venues and the baseline
    market.

    The funder lookup and every rule of both venues read them: a slice of the
    trade history that the audit would otherwise scan and deduplicate a dozen
    times, so it is stored before use.
    """
    platforms = (*tr.AUDITED_VENUES, *rules.BASELINE_PLATFORMS)
    return trade_window(t, as_of, until).where(F.col("platform").isin(*platforms))


def funding_state(t: Tables) -> DataFrame:
    """First inbound transaction of every address over all history.

    Stored, and brought up to date from the transactions that arrived since. When
    labels change, senders may count that did not before, so it is built anew.
    """
    return maintained_table(
        t.spark, t.root, "funding_state", "chain_txs", ("address_labels",),
        lambda txs: funding.funding_state(txs, t.address_labels),
        lambda state, txs: funding.merge_funding_state(state, txs, t.address_labels), SCHEMAS["chain_txs"])


def compute_wallet_funders(t: Tables, as_of=DEFAULT_AS_OF, until=None, state: DataFrame | None = None) -> DataFrame:
    """First funder of every wallet active on the audited venues in the window,
    looked up in ``state`` or else in all transactions."""
    wallets = tr.active_wallets(trade_window(t, as_of, until, distinct=False))
    if state is None:
        return funding.first_funders(t.chain_txs, t.address_labels, wallets).select("wallet", "funder")
    return state.join(wallets, "wallet", "left_semi").select("wallet", "funder")


def venue_wash_trades(t: Tables, venue: str, funders: DataFrame, as_of=DEFAULT_AS_OF,
                      until=None, blocklist: dict | None = None,
                      window: DataFrame | None = None) -> DataFrame:
    """Every window trade of ``venue`` with its USD value and rule flags.

    ``window`` holds the ``audited_trades``; they are computed and stored here
    when not given.
    """
    if window is None:
        window = snapshot(audited_trades(t, as_of, until), columnar=True)
    venue_trades = window.where(F.col("platform") == venue)
    base = rules.baseline_trades(window)
    mt = rules.repeat_token_sales(rules.erc721_trades(venue_trades, t.nft_collections))
    sb = rules.repeat_pair_sales(venue_trades, t.address_labels)
    lv = rules.low_volume_collections(venue_trades, base)
    hp = rules.high_price_cutoffs(venue_trades, base, rules.latest_royalties(t.royalty_updates))
    wf = rules.funding_links(venue_trades, funders)
    priced = tr.price_in_usd(venue_trades, t.erc20_tokens, t.usd_prices,
                             since=midnight_before(as_of, WINDOW_DAYS))
    priced = priced.withColumn("day", day_of(F.col("block_time")))
    if blocklist is not None:
        priced = rules.blocklist_hits(priced, **blocklist)
    flagged = rules.flag_trades(priced, mt, sb, lv, hp, wf, with_blocklist=blocklist is not None)
    return flagged.select(*rules.WASH_COLUMNS)


def _shared_window(t: Tables, as_of, until=None) -> DataFrame:
    """The stored ``audited_trades``, which both venue audits read."""
    return shared_table(t.spark, t.root, "audited_trades", ("nft_trades",),
                        lambda: audited_trades(t, as_of, until), as_of, until)


def _shared_funders(t: Tables, as_of, until=None) -> DataFrame:
    """The stored funder table, named ``wallet_funders``, which both venue
    audits read. A closed window, as a replay has, gets a table of its own and
    leaves the current one as it is."""
    return shared_table(t.spark, t.root, "wallet_funders" if until is None else "wallet_funders_replay",
                        FUNDER_INPUTS, lambda: compute_wallet_funders(t, as_of, until, funding_state(t)), as_of, until)


# ---------------------------------------------------------------- jobs


def recent_trades(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = WINDOW_DAYS,
                  platform: str | None = None) -> DataFrame:
    """Trades from midnight ``days`` days before ``as_of`` onward, replays once."""
    t = _tables(spark, root)
    return tr.recent_trades(t.nft_trades, as_of, days, platform).select(*TRADE_COLUMNS)


def trades_of_standard(spark: SparkSession, root: str, standard: str = "erc721") -> DataFrame:
    """Distinct trades in collections of one token standard."""
    t = _tables(spark, root)
    return (tr.trades_of_standard(t.nft_trades.dropDuplicates(), t.nft_collections, standard)
            .select("tx_hash", "block_time", "platform", "nft_contract_address", "nft_token_id",
                    "buyer", "seller"))


def price_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct trade in whole currency units and in USD at its minute."""
    t = _tables(spark, root)
    priced = tr.price_in_usd(t.nft_trades.dropDuplicates(), t.erc20_tokens, t.usd_prices)
    return priced.select("tx_hash", "block_time", "nft_contract_address", "nft_token_id",
                         "amount", "currency", "usd_price", "usd_amount")


def active_wallets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct buyers and sellers of the audited venues in the window."""
    t = _tables(spark, root)
    return tr.active_wallets(trade_window(t, as_of, distinct=False))


def exclude_listed_senders(spark: SparkSession, root: str,
                           kinds=funding.NOT_FUNDERS) -> DataFrame:
    """Transactions whose sender carries none of the label ``kinds``."""
    t = _tables(spark, root)
    kept = funding.exclude_listed(t.chain_txs, "sender", funding.labelled(t.address_labels, kinds))
    return kept.select("hash", "block_time", "sender", "recipient", "value", "success")


def first_funders(spark: SparkSession, root: str) -> DataFrame:
    """First non-exchange, non-aggregator sender to every address that ever
    received a transaction."""
    return funding_state(_tables(spark, root)).select("wallet", "funder", "funded_at")


def wallet_funders(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First funder of every wallet active on the audited venues, stored once as
    ``wallet_funders`` for both venue audits."""
    return _shared_funders(_tables(spark, root), as_of)


def repeat_token_sales(spark: SparkSession, root: str, venue: str = "lumen",
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule mt groups of one venue."""
    t = _tables(spark, root)
    v = trade_window(t, as_of).where(F.col("platform") == venue)
    return rules.repeat_token_sales(rules.erc721_trades(v, t.nft_collections))


def repeat_pair_sales(spark: SparkSession, root: str, venue: str = "lumen",
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule sb pairs of one venue."""
    t = _tables(spark, root)
    v = trade_window(t, as_of, distinct=False).where(F.col("platform") == venue)
    return rules.repeat_pair_sales(v, t.address_labels)


def low_volume_collections(spark: SparkSession, root: str, venue: str = "lumen",
                           as_of=DEFAULT_AS_OF, missing_as_zero: bool = False) -> DataFrame:
    """Rule lv collections of one venue."""
    t = _tables(spark, root)
    v = trade_window(t, as_of, distinct=False).where(F.col("platform") == venue)
    base = rules.baseline_trades(trade_window(t, as_of))
    return rules.low_volume_collections(v, base, missing_as_zero=missing_as_zero)


def low_volume_missing_as_zero(spark: SparkSession, root: str, venue: str = "lumen",
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule lv, also listing traded collections with no baseline USD at all."""
    return low_volume_collections(spark, root, venue, as_of, missing_as_zero=True)


def high_price_cutoffs(spark: SparkSession, root: str, venue: str = "lumen",
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule hp cutoffs of one venue."""
    t = _tables(spark, root)
    w = trade_window(t, as_of, distinct=False)
    v = w.where(F.col("platform") == venue)
    return rules.high_price_cutoffs(v, rules.baseline_trades(w),
                                    rules.latest_royalties(t.royalty_updates))


def latest_royalties(spark: SparkSession, root: str) -> DataFrame:
    """Current royalty fee of each collection."""
    t = _tables(spark, root)
    return rules.latest_royalties(t.royalty_updates)


def funding_links(spark: SparkSession, root: str, venue: str = "lumen",
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule wf pairs of one venue."""
    t = _tables(spark, root)
    funders = _shared_funders(t, as_of)
    v = trade_window(t, as_of, distinct=False).where(F.col("platform") == venue)
    return rules.funding_links(v, funders)


def blocklist_hits(spark: SparkSession, root: str, venue: str = "lumen", as_of=DEFAULT_AS_OF,
                   collections=(), wallets=(), token_ids=()) -> DataFrame:
    """Rule mn on the window trades of one venue, for the given lists."""
    t = _tables(spark, root)
    v = trade_window(t, as_of).where(F.col("platform") == venue)
    hits = rules.blocklist_hits(v, collections, wallets, token_ids)
    return hits.select("tx_hash", "block_time", "nft_contract_address", "nft_token_id",
                       "buyer", "seller", "mn_filter")


def wash_trades(spark: SparkSession, root: str, venue: str, as_of=DEFAULT_AS_OF,
                blocklist: dict | None = None, until=None) -> DataFrame:
    """The audit of one venue."""
    t = _tables(spark, root)
    return venue_wash_trades(t, venue, _shared_funders(t, as_of, until), as_of, until, blocklist,
                             _shared_window(t, as_of, until))


def wash_trades_lumen(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every recent lumen trade with its wash-trading flags, stored once as
    ``wash_trades_lumen`` for the summaries of the audit."""
    return shared_table(spark, root, "wash_trades_lumen", AUDIT_INPUTS,
                        lambda: wash_trades(spark, root, "lumen", as_of), as_of)


def wash_trades_quartz(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every recent quartz trade with its wash-trading flags, stored once as
    ``wash_trades_quartz`` for the summaries of the audit."""
    return shared_table(spark, root, "wash_trades_quartz", AUDIT_INPUTS,
                        lambda: wash_trades(spark, root, "quartz", as_of), as_of)


def wash_trades_blocklisted(spark: SparkSession, root: str, venue: str = "lumen",
                            as_of=DEFAULT_AS_OF, collections=(), wallets=(),
                            token_ids=()) -> DataFrame:
    """The venue audit with the blocklist rule switched on for the given lists."""
    lists = {"collections": collections, "wallets": wallets, "token_ids": token_ids}
    return wash_trades(spark, root, venue, as_of, blocklist=lists)


def wash_trades_replay(spark: SparkSession, root: str, venue: str = "lumen",
                       as_of=DEFAULT_AS_OF, until=None) -> DataFrame:
    """The venue audit for a past date, every window closed at ``until``
    (default one day after ``as_of``). Funding history stays unbounded."""
    if until is None:
        until = as_utc(as_of) + dt.timedelta(days=1)
    return wash_trades(spark, root, venue, as_of, until=until)


def both_venues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored audits of both venues."""
    return wash_trades_lumen(spark, root, as_of).unionByName(wash_trades_quartz(spark, root, as_of))


def wash_rule_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per venue and rule, the flagged trade count and their USD volume; rules
    ``any`` and ``none`` count trades flagged by some rule and by none."""
    flagged = both_venues(spark, root, as_of)
    names = list(rules.RULES) + ["any", "none"]
    tests = [F.col(f"{r}_filter") for r in rules.RULES] + [F.col("any_filter"), ~F.col("any_filter")]
    per_rule = flagged.select(
        "platform", "usd_amount",
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), c.alias("hit"))
                            for n, c in zip(names, tests)])).alias("_r"))
    counts = (per_rule.where(F.col("_r.hit"))
              .groupBy("platform", F.col("_r.rule").alias("rule"))
              .agg(F.count(F.lit(1)).alias("trades"), F.sum("usd_amount").alias("usd_volume")))
    frame = spark.createDataFrame([(p, r) for p in tr.AUDITED_VENUES for r in names],
                                  "platform string, rule string")
    return (frame.join(counts, ["platform", "rule"], "left")
            .select("platform", "rule", F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
                    "usd_volume"))


def collection_wash_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per venue and collection: recent trades and USD volume, and the flagged part."""
    t = _tables(spark, root)
    flagged = both_venues(spark, root, as_of)
    usd = F.coalesce(F.col("usd_amount"), F.lit(0.0))
    agg = (flagged.groupBy("platform", "nft_contract_address")
           .agg(F.count(F.lit(1)).alias("trades"),
                F.count(F.when(F.col("any_filter"), 1)).alias("flagged"),
                F.sum(usd).alias("usd_volume"),
                F.sum(F.when(F.col("any_filter"), usd).otherwise(0.0)).alias("flagged_usd")))
    names = t.nft_collections.select(F.col("contract_address").alias("nft_contract_address"), "name")
    return (agg.join(names, "nft_contract_address", "left")
            .select("platform", "nft_contract_address", "name", "trades", "flagged",
                    "usd_volume", "flagged_usd"))


def wash_daily_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per venue and day of the window: trades, flagged trades, and their USD
    volume (0 when none is known): the audit as a time series."""
    flagged = both_venues(spark, root, as_of)
    usd = F.coalesce(F.col("usd_amount"), F.lit(0.0))
    return (flagged.groupBy("platform", "day")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count(F.when(F.col("any_filter"), 1)).alias("flagged"),
                 F.sum(usd).alias("usd_volume"),
                 F.sum(F.when(F.col("any_filter"), usd).otherwise(0.0)).alias("flagged_usd")))


def wash_trades_incremental(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily re-run of both venue audits into one table partitioned by platform
    and day. The run replaces every day of its window, days without trades any
    more included; earlier days stay as their last run left them. Running again
    or resuming leaves the same table, which ``wash_trade_history`` reads. Returns
    this run's rows from the stored audits, which later runs do not touch."""
    flagged = both_venues(spark, root, as_of)
    replace_since(flagged, table_path(spark, "wash_trades", root), "day",
                  midnight_before(as_of, WINDOW_DAYS).date(), by=("platform",))
    return flagged.select(*rules.WASH_COLUMNS)


def wash_trade_history(spark: SparkSession, root: str) -> DataFrame:
    """All days that runs of ``wash_trades_incremental`` have written."""
    use_utc(spark)
    return read_days(spark, table_path(spark, "wash_trades", root)).select(*rules.WASH_COLUMNS)


def wash_rings(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rings of wallets tied together by suspicious trades with each other on
    either audited venue, directly or through others."""
    return rules.trading_rings(both_venues(spark, root, as_of))


def funding_roots(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Where the money of each wallet on the audited venues first came from,
    following first funders back over any number of steps."""
    t = _tables(spark, root)
    wallets = tr.active_wallets(trade_window(t, as_of, distinct=False))
    return funding.funding_roots(wallets, funding_state(t))


def wash_wallet_exposure(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per venue and wallet: window trades it took part in, how many were
    flagged, and their USD volume. A self-trade counts once.

    Each trade is split into its distinct parties and aggregated once by
    (venue, wallet), so a wallet behind a large share of the trades is
    combined map-side.
    """
    flagged = both_venues(spark, root, as_of)
    parties = flagged.select(
        "platform", "any_filter", "usd_amount",
        F.explode(F.array_distinct(F.array("buyer", "seller"))).alias("wallet"))
    usd = F.coalesce(F.col("usd_amount"), F.lit(0.0))
    return (parties.where(F.col("wallet").isNotNull())
            .groupBy("platform", "wallet")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count(F.when(F.col("any_filter"), 1)).alias("flagged"),
                 F.sum(F.when(F.col("any_filter"), usd).otherwise(0.0)).alias("flagged_usd")))


def funder_clusters(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Wallets grouped by their first funder: per funder, the active wallets it
    funded, the audited-venue window trades touching them (once per trade),
    and the trades between two wallets it funded (the cluster view behind
    rule wf)."""
    t = _tables(spark, root)
    funders = _shared_funders(t, as_of)
    trades = (trade_window(t, as_of).where(F.col("platform").isin(*tr.AUDITED_VENUES))
              .select("tx_hash", "block_time", "platform", "nft_contract_address", "nft_token_id",
                      "buyer", "seller", "original_amount", "currency_contract", "usd_amount",
                      "ingested_at"))
    fb = funders.select(F.col("wallet").alias("buyer"), F.col("funder").alias("_fb"))
    fs = funders.select(F.col("wallet").alias("seller"), F.col("funder").alias("_fs"))
    linked = trades.join(fb, "buyer", "left").join(fs, "seller", "left")
    per_funder = linked.select(
        (F.col("_fb") == F.col("_fs")).alias("_inside"),
        F.explode(F.array_distinct(F.array_compact(F.array("_fb", "_fs")))).alias("funder"))
    trade_counts = per_funder.groupBy("funder").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(F.col("_inside"), 1)).alias("internal_trades"))
    sizes = funders.groupBy("funder").agg(F.count(F.lit(1)).alias("wallets"))
    return (sizes.join(trade_counts, "funder", "left")
            .select("funder", "wallets", F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
                    F.coalesce("internal_trades", F.lit(0)).cast("bigint").alias("internal_trades")))
