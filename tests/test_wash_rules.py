"""Hand-worked cases for the trade window, pricing and the wash rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from mintscope.operators import funding, trades as tr, wash as rules
from mintscope.plans import wash as plan
from tests.frames import FolderTables, addr, h, table, ts

A, B, G, X = addr(0xA), addr(0xB), addr(0x6), addr(0xEE)
COLL, COLL1155 = addr(0xC1), addr(0xC2)
WETH = addr(0xE1)


def trade(n, when, buyer=A, seller=B, platform="lumen", coll=COLL, token="1", amount=10**18,
          currency=WETH, usd=None, tx=None):
    return {"tx_hash": h(tx if tx is not None else n), "block_time": ts(when), "platform": platform,
            "nft_contract_address": coll, "nft_token_id": token, "buyer": buyer, "seller": seller,
            "original_amount": amount, "currency_contract": currency, "usd_amount": usd,
            "ingested_at": ts(when)}


def test_window_has_no_upper_bound_and_drops_replays(spark):
    rows = [trade(1, "2023-12-31T23:59:59"), trade(2, "2024-01-01T00:00:00"),
            trade(3, "2024-02-05T00:00:00"), trade(3, "2024-02-05T00:00:00")]
    out = tr.recent_trades(table(spark, "nft_trades", rows), "2024-01-31T00:00:00", 30)
    assert sorted(r.tx_hash for r in out.collect()) == [h(2), h(3)]


def test_price_is_taken_at_the_exact_minute_only(spark):
    tokens = table(spark, "erc20_tokens", [{"contract_address": WETH, "symbol": "WETH", "decimals": 18}])
    prices = table(spark, "usd_prices", [{"contract_address": WETH, "minute": ts("2024-01-01T10:00:00"),
                                          "price": 2000.0}])
    trades = table(spark, "nft_trades", [trade(1, "2024-01-01T10:00:59"), trade(2, "2024-01-01T10:01:00")])
    out = {r.tx_hash: r for r in tr.price_in_usd(trades, tokens, prices).collect()}
    assert out[h(1)].usd_price == 2000.0 and out[h(1)].usd_amount == 2000.0
    assert out[h(2)].usd_price is None and out[h(2)].usd_amount is None


def test_unlisted_currency_gives_null_amount_and_symbol(spark):
    tokens = table(spark, "erc20_tokens", [{"contract_address": WETH, "symbol": "WETH", "decimals": 18}])
    trades = table(spark, "nft_trades", [trade(1, "2024-01-01T10:00:00", amount=15 * 10**17, currency=X)])
    row = tr.with_currency(trades, tokens).collect()[0]
    assert row.amount is None and row.currency is None


def test_repeat_token_sales(spark):
    rows = [trade(i, f"2024-01-05T0{i}:00:00", token="7") for i in range(1, 4)]
    rows += [trade(10, "2024-01-05T10:00:00", token="8"), trade(11, "2024-01-05T11:00:00", token="8"),
             trade(12, "2024-01-06T00:00:00", token="8")]
    rows += [trade(20 + i, f"2024-01-05T0{i}:00:00", coll=COLL1155, token="9") for i in range(1, 4)]
    colls = table(spark, "nft_collections", [
        {"contract_address": COLL, "symbol": "C", "erc_standard": "erc721"},
        {"contract_address": COLL1155, "symbol": "D", "erc_standard": "erc1155"}])
    out = rules.repeat_token_sales(rules.erc721_trades(table(spark, "nft_trades", rows), colls)).collect()
    assert [(r.nft_token_id, r.sales) for r in out] == [("7", 3)]


def test_repeat_pair_sales_counts_transactions_in_both_directions(spark):
    labels = table(spark, "address_labels", [{"address": G, "kind": "aggregator", "label": "agg"}])
    three = [trade(1, "2024-01-05T01:00:00", A, B), trade(2, "2024-01-05T02:00:00", B, A),
             trade(3, "2024-01-05T03:00:00", A, B)]
    two_txs = [trade(4, "2024-01-06T01:00:00", A, B, tx=40), trade(5, "2024-01-06T02:00:00", B, A, tx=40),
               trade(6, "2024-01-06T03:00:00", A, B, tx=41)]
    out = rules.repeat_pair_sales(table(spark, "nft_trades", three + two_txs), labels).collect()
    assert [(str(r.day), r.wallet_a, r.wallet_b, r.txs) for r in out] == [("2024-01-05", A, B, 3)]


def test_aggregator_buys_are_not_counted_but_are_flagged(spark):
    labels = table(spark, "address_labels", [{"address": G, "kind": "aggregator", "label": "agg"}])
    qualifies = [trade(i, f"2024-01-05T0{i}:00:00", A, G) for i in range(1, 4)]
    qualifies.append(trade(4, "2024-01-05T05:00:00", G, A))
    only_buys = [trade(10 + i, f"2024-01-06T0{i}:00:00", G, B) for i in range(1, 4)]
    trades = table(spark, "nft_trades", qualifies + only_buys).withColumn("day", F.to_date("block_time"))
    sb = rules.repeat_pair_sales(trades, labels)
    empty = trades.limit(0)
    flagged = rules.flag_trades(
        trades, empty.select("day", "nft_contract_address", "nft_token_id"),
        sb, empty.select("nft_contract_address"),
        empty.select("nft_contract_address", F.lit(0.0).alias("cutoff_usd")),
        empty.select("buyer", "seller"))
    got = {r.tx_hash: r.sb_filter for r in flagged.collect()}
    assert all(got[h(i)] for i in range(1, 5))
    assert not any(got[h(10 + i)] for i in range(1, 4))


def test_self_trades_and_null_wallets_do_not_pair_up(spark):
    labels = table(spark, "address_labels", [])
    rows = [trade(1, "2024-01-05T01:00:00", A, A), trade(2, "2024-01-05T02:00:00", A, A),
            trade(3, "2024-01-05T03:00:00", A, None)]
    assert rules.repeat_pair_sales(table(spark, "nft_trades", rows), labels).count() == 0


def test_low_volume_threshold_is_strict_and_missing_volume_is_not_listed(spark):
    c1, c2, c3 = addr(0xD1), addr(0xD2), addr(0xD3)
    venue = table(spark, "nft_trades", [trade(1, "2024-01-05T01:00:00", coll=c) for c in (c1, c2, c3)])
    base = table(spark, "nft_trades", [trade(5, "2024-01-05T01:00:00", platform="harbor", coll=c1, usd=99.99),
                                       trade(6, "2024-01-05T01:00:00", platform="harbor", coll=c2, usd=100.0)])
    out = rules.low_volume_collections(venue, base).collect()
    assert [r.nft_contract_address for r in out] == [c1]
    zero = {r.nft_contract_address for r in rules.low_volume_collections(venue, base, missing_as_zero=True).collect()}
    assert zero == {c1, c3}


def test_high_price_uses_latest_royalty_and_strict_cutoff(spark):
    royalties = table(spark, "royalty_updates", [
        {"collection": COLL, "fee": 500, "block_time": ts("2023-01-01T00:00:00"), "block_number": 1,
         "tx_hash": h(1), "log_index": 0},
        {"collection": COLL, "fee": 0, "block_time": ts("2023-06-01T00:00:00"), "block_number": 2,
         "tx_hash": h(2), "log_index": 0}])
    venue = table(spark, "nft_trades", [trade(1, "2024-01-05T01:00:00")])
    base = table(spark, "nft_trades", [trade(9, "2024-01-05T01:00:00", platform="harbor", usd=10.0)])
    cut = rules.high_price_cutoffs(venue, base, rules.latest_royalties(royalties)).collect()
    assert [(r.nft_contract_address, r.cutoff_usd) for r in cut] == [(COLL, 100.0)]
    priced = spark.createDataFrame([(COLL, 100.0), (COLL, 100.01), (COLL, None)],
                                   "nft_contract_address binary, usd_amount double")
    flags = (priced.join(spark.createDataFrame(cut), "nft_contract_address", "left")
             .select((F.col("usd_amount") > F.col("cutoff_usd")).alias("hp")).collect())
    assert sorted(str(r.hp) for r in flags) == ["False", "None", "True"]


def test_latest_royalty_ties_go_to_largest_hash_then_log_index(spark):
    t = ts("2023-01-01T00:00:00")
    royalties = table(spark, "royalty_updates", [
        {"collection": COLL, "fee": 1, "block_time": t, "block_number": 1, "tx_hash": h(1), "log_index": 9},
        {"collection": COLL, "fee": 2, "block_time": t, "block_number": 1, "tx_hash": h(2), "log_index": 0},
        {"collection": COLL, "fee": 3, "block_time": t, "block_number": 1, "tx_hash": h(2), "log_index": 1}])
    assert rules.latest_royalties(royalties).collect()[0].fee == 3


def test_funding_links(spark):
    F1, F2 = addr(0xF1), addr(0xF2)
    C, D, E, S = addr(0xC), addr(0xD), addr(0xE), addr(0x5)
    funders = spark.createDataFrame([(A, F1), (B, F1), (C, A), (S, F2)], "wallet binary, funder binary")
    rows = [trade(1, "2024-01-05T01:00:00", A, B),   # same funder
            trade(2, "2024-01-05T01:00:00", C, A),   # seller funded buyer
            trade(3, "2024-01-05T01:00:00", D, E),   # both unknown
            trade(4, "2024-01-05T01:00:00", S, S)]   # self-trade by a funded wallet
    out = {(r.buyer, r.seller) for r in rules.funding_links(table(spark, "nft_trades", rows), funders).collect()}
    assert out == {(A, B), (C, A), (S, S)}


def test_blocklist_keeps_one_row_per_trade(spark):
    rows = [trade(1, "2024-01-05T01:00:00"), trade(2, "2024-01-05T01:00:00", buyer=X, seller=None, token="5")]
    out = rules.blocklist_hits(table(spark, "nft_trades", rows), collections=[COLL.hex()],
                               wallets=[A, A], token_ids=["7"]).collect()
    assert len(out) == 2
    assert {r.tx_hash: r.mn_filter for r in out} == {h(1): True, h(2): True}
    none = rules.blocklist_hits(table(spark, "nft_trades", rows)).collect()
    assert not any(r.mn_filter for r in none)


def test_first_funder_skips_exchanges_but_not_listed_contracts(spark):
    cex, contract, wallet = addr(0x100), addr(0x200), addr(0x300)
    labels = table(spark, "address_labels", [{"address": cex, "kind": "exchange", "label": "cex"},
                                             {"address": contract, "kind": "contract", "label": "c"}])
    txs = table(spark, "chain_txs", [
        {"hash": h(1), "block_time": ts("2021-01-01T00:00:00"), "sender": cex, "recipient": A},
        {"hash": h(2), "block_time": ts("2021-01-02T00:00:00"), "sender": contract, "recipient": A},
        {"hash": h(3), "block_time": ts("2021-01-03T00:00:00"), "sender": wallet, "recipient": A}])
    out = funding.first_funders(txs, labels).collect()
    assert [(r.wallet, r.funder) for r in out] == [(A, contract)]


def test_wash_audit_keeps_every_trade_and_lists_rules_in_order(spark):
    t = FolderTables(
        spark,
        nft_trades=[trade(i, f"2024-01-05T0{i}:00:00", A, B, token="7") for i in range(1, 4)]
        + [trade(9, "2024-01-05T09:00:00", addr(0x91), addr(0x92), token="8")],
        nft_collections=[{"contract_address": COLL, "symbol": "C", "erc_standard": "erc721"}],
        erc20_tokens=[{"contract_address": WETH, "symbol": "WETH", "decimals": 18}],
    )
    funders = spark.createDataFrame([], "wallet binary, funder binary")
    out = plan.venue_wash_trades(t, "lumen", funders, as_of="2024-01-31T00:00:00").collect()
    assert len(out) == 4
    tags = {r.tx_hash: (r.wash_filters, r.any_filter) for r in out}
    assert tags[h(1)] == (["mt", "sb"], True)
    assert tags[h(9)] == ([], False)
    assert all(r.mn_filter is False and r.hp_filter is False for r in out)


def test_funding_state_merges_batches_exactly(spark, sf001):
    from mintscope.sources import Tables
    t = Tables(spark, sf001)
    cutoff = F.lit("2021-06-01 00:00:00+00:00").cast("timestamp")
    early = t.chain_txs.where(F.col("block_time") < cutoff)
    late = t.chain_txs.where(F.col("block_time") >= cutoff)
    merged = funding.merge_funding_state(funding.funding_state(early, t.address_labels), late,
                                         t.address_labels)
    full = funding.first_funders(t.chain_txs, t.address_labels)
    got = {(r.wallet, r.funder, r.funded_at) for r in merged.collect()}
    want = {(r.wallet, r.funder, r.funded_at) for r in full.collect()}
    assert got == want and len(got) > 0


def test_first_funders_of_chosen_wallets_agree_broadcast_or_not(spark, sf001):
    from mintscope.sources import Tables
    t = Tables(spark, sf001)
    wallets = (t.chain_txs.select(F.col("recipient").alias("wallet"))
               .where(F.col("wallet").isNotNull()).distinct().limit(50)
               .unionByName(spark.createDataFrame([(A,), (None,)], "wallet binary")))
    # A hot recipient: A receives a third of the rows, the earliest from a
    # labelled exchange, which must be skipped.
    cex = addr(0x100)
    extra = [{"hash": h(10_000 + i), "block_time": ts("2020-01-01T00:00:00"),
              "sender": cex if i == 0 else addr(0x500 + i % 7), "recipient": A}
             for i in range(200)]
    extra[1]["block_time"] = ts("2019-12-31T00:00:00")
    txs = t.chain_txs.unionByName(table(spark, "chain_txs", extra))
    labels = t.address_labels.unionByName(
        table(spark, "address_labels", [{"address": cex, "kind": "exchange", "label": "cex"}]))
    small = funding.first_funders(txs, labels, wallets)
    large = funding.first_funders(txs, labels, wallets, max_broadcast_keys=0)
    rows = {(r.wallet, r.funder, r.funded_at) for r in small.collect()}
    assert rows == {(r.wallet, r.funder, r.funded_at) for r in large.collect()}
    chosen = {r.wallet for r in wallets.collect() if r.wallet is not None}
    everyone = funding.first_funders(txs, labels)
    assert rows == {(r.wallet, r.funder, r.funded_at) for r in everyone.collect() if r.wallet in chosen}
    assert (A, extra[1]["sender"]) in {(w, f) for w, f, _ in rows}
