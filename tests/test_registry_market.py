"""Hand-worked cases for registry catalogs and marketplace reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from mintscope.functions import short_address
from mintscope.operators import market as mk
from mintscope.operators import registry as reg
from tests.frames import addr, h, table, ts

A, B = addr(0xA), addr(0xB)


def call(method, block, trace=(1,), success=True, project=None, text=None, tx=0, platform="Registry A"):
    return {"platform": platform, "method": method, "block_number": block, "trace_address": list(trace),
            "success": success, "project_id": project, "text_arg": text, "tx_hash": h(tx)}


def frame(spark, rows):
    return spark.createDataFrame(
        [(r["platform"], r["method"], r["block_number"], r["trace_address"], r["success"],
          r["project_id"], r["text_arg"], r["tx_hash"]) for r in rows],
        "platform string, method string, block_number bigint, trace_address array<int>, "
        "success boolean, project_id bigint, text_arg string, tx_hash binary")


def adds(spark):
    return frame(spark, [call("addProject", 1, [10], text="b", tx=1), call("addProject", 1, [2], text="a", tx=2),
                         call("addProject", 2, [1], success=False, text="failed", tx=3),
                         call("addProject", 3, [1], text="c", tx=4)])


def renames(spark, extra=()):
    return frame(spark, [call("updateProjectName", 10, project=3, text="x", tx=11),
                         call("updateProjectName", 20, project=3, text="y", tx=12),
                         call("updateProjectName", 10, project=4, text="z", tx=13), *extra])


def test_artist_rules_of_the_two_registries(spark):
    a_rows = [call("updateProjectArtistName", 10, project=7, text="Ann", tx=1),
              call("updateProjectArtistName", 20, project=7, success=False, text="Bad", tx=2)]
    a = reg.artists_latest_block(frame(spark, a_rows)).collect()
    assert [(r.project_id, r.artist_name) for r in a] == [(7, "Ann")]
    b = reg.artists_any_latest_block(frame(spark, [dict(r, platform="Registry B") for r in a_rows])).collect()
    assert b == []


def test_registry_b_repeats_an_update_per_project_sharing_its_block(spark):
    rows = [call("updateProjectArtistName", 10, project=1, text="One", tx=1, platform="Registry B"),
            call("updateProjectArtistName", 10, project=2, text="Two", tx=2, platform="Registry B")]
    a = reg.artists_latest_block(frame(spark, [dict(r, platform="Registry A") for r in rows])).collect()
    assert sorted((r.project_id, r.artist_name) for r in a) == [(1, "One"), (2, "Two")]
    b = reg.artists_any_latest_block(frame(spark, rows)).collect()
    assert sorted((r.project_id, r.artist_name) for r in b) == [(1, "One"), (1, "One"), (2, "Two"), (2, "Two")]


def test_registry_token_ids_split_exactly(spark):
    df = spark.createDataFrame([("Registry A", "23000145"), ("", "9" * 78), ("Registry B", "145")],
                               "platform string, token_id string")
    out = {r.token_id: (r.project_id, r.edition) for r in mk.split_token_ids(df).collect()}
    assert out["23000145"] == (23, 145)
    assert out["9" * 78] == (None, None)
    assert out["145"] == (0, 145)


def test_unknown_currency_uses_18_decimals_and_hex_text(spark):
    cur = addr(0xCC)
    pay = table(spark, "market_payments", [{"trade_id": 1, "cost": 15 * 10**17, "currency": cur}])
    tokens = table(spark, "erc20_tokens", [])
    row = mk.scale_amounts(pay, tokens).collect()[0]
    assert row.price == 1.5 and row.currency_text == "\\x" + cur.hex()


def test_sale_type_prefers_listing_and_missing_transaction_is_blank(spark):
    pay = table(spark, "market_payments", [
        {"trade_id": 1, "tx_hash": h(1), "buyer": A, "seller": A},
        {"trade_id": 2, "tx_hash": h(2), "buyer": A, "seller": B},
        {"trade_id": 3, "tx_hash": h(3), "buyer": A, "seller": B}])
    txs = table(spark, "chain_txs", [{"hash": h(1), "sender": A}, {"hash": h(2), "sender": B}])
    out = {r.trade_id: r.sale_type for r in mk.classify_sales(pay, txs).collect()}
    assert out == {1: "Listing", 2: "Bid", 3: ""}


def test_short_addresses(spark):
    a = bytes.fromhex("abcdef" + "11" * 14 + "000789")
    df = spark.createDataFrame([(a,), (None,)], "a binary")
    rows = df.select(short_address(F.col("a")).alias("s"),
                     short_address(F.col("a"), 4, "...").alias("l")).collect()
    assert rows[0].s == "0xabc..789" and rows[0].l == "0xabcd...789"
    assert rows[1].s == "0x.." and rows[1].l == "0x..."


def test_trader_totals_count_self_trades_twice(spark):
    df = spark.createDataFrame([(A, B, 2.0), (A, A, 1.0)], "buyer binary, seller binary, price double")
    out = {r.wallet: (r.buy_volume, r.sell_volume, r.total_volume, r.trades)
           for r in mk.trader_totals(df).collect()}
    assert out == {A: (3.0, 1.0, 4.0, 3), B: (0.0, 2.0, 2.0, 1)}


def test_top_prices_put_nulls_first(spark):
    df = spark.createDataFrame([(5.0,), (None,), (9.0,)], "price double")
    out = [r.price for r in df.orderBy(F.col("price").desc_nulls_first()).limit(12).collect()]
    assert out == [None, 9.0, 5.0]


def test_collection_floor_has_exact_medians(spark):
    coll, other, weth, coin = addr(0xC0), addr(0xC1), addr(0xE), addr(0xF)
    prices = {(1, weth): [9, 1, 4, 2], (2, weth): [7, 3, 5], (1, coin): [8], (3, weth): [6, 6]}
    pay, tok = [], []
    for (day, currency), costs in prices.items():
        for cost in costs:
            k = len(pay)
            pay.append({"trade_id": k, "block_time": ts(f"2024-01-0{day}T12:00:00"), "tx_hash": h(k), "buyer": A, "seller": B,
                        "cost": cost * 100, "currency": currency})
            # Two tokens of one collection count once, a second collection in its own right.
            tok += [{"trade_id": k, "tx_hash": h(k), "token_address": coll, "token_id": i} for i in "12"]
    tok += [{"trade_id": 0, "tx_hash": h(0), "token_address": other, "token_id": "1"},
            {"trade_id": 1, "tx_hash": h(0), "token_address": other, "token_id": "1"}]
    pay.append({"trade_id": 99, "block_time": ts("2024-01-01T12:00:00"), "tx_hash": h(99), "buyer": A, "seller": B,
                "cost": 1, "currency": weth})
    currencies = table(spark, "erc20_tokens", [{"contract_address": weth, "symbol": "WETH", "decimals": 2},
                                               {"contract_address": coin, "symbol": None, "decimals": 2}])
    rows = mk.daily_floor(table(spark, "market_payments", pay), table(spark, "market_tokens", tok), currencies).collect()
    got = {(bytes(r[0]), r[1].day, bytes(r[2])): tuple(r[3:]) for r in rows}
    assert got == {(coll, 1, weth): ("WETH", 4, 1.0, 3.0), (coll, 2, weth): ("WETH", 3, 3.0, 5.0),
                   (coll, 1, coin): (None, 1, 8.0, 8.0), (coll, 3, weth): ("WETH", 2, 6.0, 6.0),
                   (other, 1, weth): ("WETH", 1, 9.0, 9.0)}
