"""Resales, holders and settlement against plain Python versions on small
random tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from mintscope.operators import tokens
from tests.frames import addr, h, table, ts

ART, COINS, OTHER = addr(0xA7), addr(0x11), addr(0xF0)
WETH = addr(0xE7)
ZERO = bytes(20)
START = ts("2024-03-01T00:00:00")


def at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def minute_of(time) -> int:
    return int((time.replace(tzinfo=dt.timezone.utc) - START).total_seconds() // 60)


def plain(value):
    return bytes(value) if isinstance(value, bytearray) else value


@pytest.fixture(scope="module")
def metadata(spark):
    collections = table(spark, "nft_collections", [
        {"contract_address": ART, "symbol": "A", "erc_standard": "erc721"},
        {"contract_address": OTHER, "symbol": "O", "erc_standard": "erc721"},
        {"contract_address": COINS, "symbol": "C", "erc_standard": "erc1155"}])
    currencies = table(spark, "erc20_tokens", [{"contract_address": WETH, "symbol": "WETH", "decimals": 2}])
    # Every seventh minute has no price.
    prices = table(spark, "usd_prices", [{"contract_address": WETH, "minute": at(k), "price": 2.0}
                                         for k in range(60) if k % 7])
    return collections, currencies, prices


def random_trades(seed: int, n: int = 250) -> list[dict]:
    draw = random.Random(seed)
    rows = []
    for k in range(n):
        rows.append({"tx_hash": h(draw.randint(1, n)), "block_time": at(draw.randint(0, 40)),
                     "platform": draw.choice(["lumen", "other"]), "nft_contract_address": draw.choice([ART, ART, OTHER, COINS]),
                     "nft_token_id": draw.choice(["1", "01", "2"]), "buyer": draw.choice([None, *map(addr, range(1, 5))]),
                     "seller": draw.choice([None, *map(addr, range(1, 5))]), "original_amount": draw.choice([100, 250, None]),
                     "currency_contract": draw.choice([WETH, WETH, WETH, COINS]), "ingested_at": at(100)})
    return rows + [dict(row, ingested_at=at(101)) for row in rows[::9]]


def usd(row):
    if row["original_amount"] is None or row["currency_contract"] != WETH or minute_of(row["block_time"]) % 7 == 0:
        return None
    return row["original_amount"] / 100 * 2.0


def once(rows):
    return [dict(items) for items in {tuple((k, v) for k, v in row.items() if k != "ingested_at") for row in rows}]


def plain_resales(rows):
    trades, out = [r for r in once(rows) if r["nft_contract_address"] != COINS], Counter()
    for sale in trades:
        seller, token = sale["seller"], (sale["nft_contract_address"], sale["nft_token_id"])
        same = [t for t in trades if (t["nft_contract_address"], t["nft_token_id"]) == token
                and t["block_time"] < sale["block_time"]]
        bought = [t for t in same if seller and t["buyer"] == seller]
        if bought:
            buy = max(bought, key=lambda t: (t["block_time"], t["tx_hash"], usd(t) is not None, usd(t) or 0))
            if not any(t["seller"] == seller and t["block_time"] > buy["block_time"] for t in same):
                profit = None if usd(buy) is None or usd(sale) is None else usd(sale) - usd(buy)
                out[(*token, seller, minute_of(buy["block_time"]), minute_of(sale["block_time"]), buy["tx_hash"],
                     sale["tx_hash"], usd(buy), usd(sale), profit)] += 1
    return out


@pytest.mark.parametrize("seed", range(3))
def test_resales_equal_nested_loops(spark, metadata, seed):
    rows = random_trades(seed)
    found = tokens.resales(tokens.priced_token_trades(table(spark, "nft_trades", rows), *metadata)).collect()
    got = Counter((*map(plain, r[:3]), minute_of(r.bought_at), minute_of(r.sold_at), *map(plain, r[5:])) for r in found)
    assert got == plain_resales(rows)
    assert sum(got.values()) > 10


def test_a_resale_for_more_is_a_profit(spark, metadata):
    trade = {"platform": "lumen", "nft_contract_address": ART, "nft_token_id": "7", "currency_contract": WETH}
    rows = [dict(trade, tx_hash=h(1), block_time=at(1), buyer=addr(1), seller=addr(9), original_amount=5000),
            dict(trade, tx_hash=h(2), block_time=at(2), buyer=addr(2), seller=addr(1), original_amount=7500)]
    found = tokens.resales(tokens.priced_token_trades(table(spark, "nft_trades", rows), *metadata)).collect()
    assert [(plain(r.seller), r.profit_usd) for r in found] == [(addr(1), 50.0)]


def random_transfers(seed: int, n: int = 300) -> list[dict]:
    draw = random.Random(seed)
    rows = [{"tx_hash": h(draw.randint(1, 60)), "block_time": at(draw.randint(0, 25)), "log_index": draw.randint(0, 2),
             "contract_address": draw.choice([ART, ART, OTHER, COINS]), "token_id": str(draw.randint(1, 12)),
             "sender": addr(draw.randint(1, 4)), "recipient": draw.choice([ZERO, *map(addr, range(1, 6))])} for _ in range(n)]
    return rows + rows[::5]


def plain_holdings(rows):
    by_token = defaultdict(set)
    for r in rows:
        if r["contract_address"] != COINS:
            by_token[r["contract_address"], r["token_id"]].add(
                (r["block_time"], r["log_index"], r["tx_hash"], r["recipient"]))
    out = Counter()
    for token, moves in by_token.items():
        held = []
        for time, _, _, recipient in sorted(moves):
            if not held or held[-1][0] != recipient:
                held.append((recipient, minute_of(time)))
        for (holder, since), following in zip(held, [*held[1:], (None, None)]):
            if holder != ZERO:
                out[*token, holder, since, following[1]] += 1
    return out


@pytest.mark.parametrize("seed", range(2))
def test_holders_and_their_history_equal_a_replay(spark, metadata, seed):
    rows, trades = random_transfers(seed), random_trades(seed)
    moved = tokens.token_transfers(table(spark, "nft_transfers", rows), metadata[0])
    history = Counter((*map(plain, r[:3]), minute_of(r.held_from), r.held_until and minute_of(r.held_until))
                      for r in tokens.holdings(moved).collect())
    want = plain_holdings(rows)
    assert history == want

    held = defaultdict(list)
    for collection, token, holder, _, until in want:
        if until is None:
            held[collection].append((token, holder))
    got = {plain(r[0]): tuple(r[1:]) for r in tokens.holder_counts(tokens.present_holders(moved)).collect()}
    assert got == {c: (len(own), len({o for _, o in own}), max(Counter(o for _, o in own).values())) for c, own in held.items()}

    worth = {}
    for t in trades:
        key = t["nft_contract_address"], t["nft_token_id"]
        if usd(t) is not None:
            worth[key] = max(worth.get(key, (at(-1), 0)), (t["block_time"], usd(t)))
    priced = tokens.price_in_usd(table(spark, "nft_trades", trades), *metadata[1:])
    owned = {plain(r[0]): tuple(r[1:]) for r in
             tokens.portfolios(tokens.present_holders(moved), tokens.latest_values_usd(priced)).collect()}
    wallets = defaultdict(list)
    for collection, own in held.items():
        for token, holder in own:
            wallets[holder].append((collection, worth.get((collection, token))))
    assert owned == {w: (len(own), len({c for c, _ in own}), sum(v is not None for _, v in own),
                         sum(v[1] for _, v in own if v)) for w, own in wallets.items()}


def test_a_token_passed_on_counts_for_its_last_holder(spark, metadata):
    a, b, c = addr(1), addr(2), addr(3)
    move = {"contract_address": ART, "log_index": 0}
    rows = [dict(move, tx_hash=h(1), block_time=at(1), token_id="1", sender=a, recipient=b),
            dict(move, tx_hash=h(2), block_time=at(2), token_id="1", sender=b, recipient=c),
            dict(move, tx_hash=h(3), block_time=at(3), token_id="2", sender=a, recipient=c)]
    moved = tokens.token_transfers(table(spark, "nft_transfers", rows), metadata[0])
    assert [tuple(r[1:]) for r in tokens.holder_counts(tokens.present_holders(moved)).collect()] == [(2, 1, 2)]


def test_settlement_follows_transfers_in_any_order(spark):
    a, b, x, y = addr(1), addr(2), addr(8), addr(9)
    ways = {  # transfers of the token in the trade's transaction, and the outcome for a sale from a to b
        1: ([(a, b)], "delivered"), 2: ([(x, b), (a, x)], "delivered"), 3: ([(a, x)], "diverted"),
        4: ([(b, a)], "diverted"), 5: ([], "missing"), 6: ([(a, x), (x, a), (x, y), (y, b), (a, x)], "delivered")}
    trade = {"block_time": at(1), "platform": "lumen", "nft_contract_address": ART, "nft_token_id": "1",
             "currency_contract": WETH}
    trades = [dict(trade, tx_hash=h(k), buyer=b, seller=a) for k in ways]
    trades += [dict(trades[0], ingested_at=at(3)), dict(trade, tx_hash=h(6), buyer=a, seller=a),
               dict(trade, tx_hash=h(2), buyer=a, seller=a), dict(trade, tx_hash=h(1), buyer=None, seller=a),
               dict(trade, tx_hash=h(1), buyer=b, seller=None), dict(trade, tx_hash=h(1), nft_token_id="01", buyer=b, seller=a)]
    moves = [{"tx_hash": h(k), "block_time": at(1), "log_index": i, "contract_address": ART, "token_id": "1",
              "sender": s, "recipient": r} for k, (steps, _) in ways.items() for i, (s, r) in enumerate(steps)]
    got = Counter((plain(r.tx_hash), r.nft_token_id, plain(r.seller), plain(r.buyer), r.status) for r in tokens.settlement(
        tokens.distinct_trades(table(spark, "nft_trades", trades)), table(spark, "nft_transfers", moves)).collect())
    want = Counter((h(k), "1", a, b, status) for k, (_, status) in ways.items())
    want += Counter([(h(6), "1", a, a, "delivered"), (h(2), "1", a, a, "diverted"), (h(1), "1", a, None, "diverted"),
                     (h(1), "1", None, b, "diverted"), (h(1), "01", a, b, "missing")])
    assert got == want
