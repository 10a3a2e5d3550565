"""Circles of sales against reachability in plain Python, and the price index
against a direct least-squares fit. All rows are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from mintscope.operators import graph, tokens
from tests.frames import addr, h, ts

TRADES = ("nft_contract_address binary, nft_token_id string, block_time timestamp, tx_hash binary, buyer binary, "
          "seller binary, usd_amount double")
RESALES = "bought_at timestamp, sold_at timestamp, bought_usd double, sold_usd double"


def reachable(links):
    """Every node with all nodes it leads to."""
    ahead = {n: {b for a, b in links if a == n} for link in links for n in link}
    for middle in ahead:
        for n in ahead:
            if middle in ahead[n]:
                ahead[n] |= ahead[middle]
    return ahead


def test_circles_equal_mutual_reachability(spark):
    draw = random.Random(5)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(75)]
    ring = draw.sample(range(100, 180), 80)
    links += list(zip(ring, ring[1:] + ring[:1]))  # one long circle
    links += [(200, 201), (201, 202), (202, 201), (200, 200), (202, 190), (190, 203), (203, 204), (204, 203)]
    ahead = reachable(links)
    expected = {n: min(m for m in ahead[n] if n in ahead[m]) for n in ahead if n in ahead[n]}
    found = graph.circles(spark.createDataFrame(links + links[:9] + [(None, 1), (1, None)], "a int, b int")).collect()
    assert len(found) == len(expected) and dict(found) == expected


def test_no_turn_sends_a_table_through_the_driver(spark, monkeypatch):
    plans = []

    def snapshot(df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept(df, **options)

    kept = graph.snapshot
    monkeypatch.setattr(graph, "snapshot", snapshot)
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4)], "a int, b int")
    graph.snapshot(graph.circles(links))
    graph.snapshot(graph.connected_components(links))
    graph.snapshot(graph.chain_ends(spark.createDataFrame([(1, 2), (2, 3), (3, 2), (7, 8)], "node int, next int")))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_a_token_sold_round(spark):
    a, b, c, d = map(addr, range(1, 5))

    def sale(seller, buyer, minute, usd, token="1"):
        return addr(9), token, ts(f"2024-03-01T00:{minute:02}:00"), h(minute), buyer, seller, usd

    rows = [sale(a, b, 5, 10.0), sale(b, c, 1, None), sale(c, a, 3, 2.5), sale(c, d, 9, 99.0), sale(None, a, 2, 1.0),
            sale(a, b, 6, 7.0, "01"), sale(d, d, 7, None, "01")]
    got = {r.nft_token_id: r for r in tokens.sale_circles(spark.createDataFrame(rows, TRADES)).collect()}
    assert {k: (bytes(r.circle), r.wallets, r.sales, r.first_sale.minute, r.last_sale.minute, r.usd_volume)
            for k, r in got.items()} == {"1": (a, 3, 3, 1, 5, 12.5), "01": (d, 1, 1, 7, 7, 0.0)}


def test_index_of_one_token(spark):
    rows = [(ts("2024-03-04T00:00:00"), ts("2024-03-11T00:00:00"), 100.0, 150.0),
            (ts("2024-03-04T00:00:00"), ts("2024-03-10T23:59:59"), 1.0, 9.0),
            (ts("2024-02-01T00:00:00"), ts("2024-03-11T00:00:00"), 0.0, 9.0)]
    got = tokens.price_index(spark.createDataFrame(rows, RESALES)).collect()
    assert [(str(r.week), round(r.price_index, 9), r.resales) for r in got] == [
        ("2024-03-04", 100.0, 1), ("2024-03-11", 150.0, 1)]
    assert tokens.price_index(spark.createDataFrame([], RESALES)).collect() == []


def test_index_equals_a_direct_fit(spark):
    draw = random.Random(3)
    days = [ts(f"2024-04-{1 + 7 * k:02}T12:00:00") for k in range(4)]  # Mondays
    apart = [ts("2024-06-03T00:00:00"), ts("2024-06-10T00:00:00")]
    sales = []
    for _ in range(60):
        i, j = sorted(draw.sample(range(4), 2))
        sales.append((i, j, draw.uniform(1, 9), draw.uniform(1, 9)))
    design = np.zeros((len(sales), 4))
    for k, (i, j, _, _) in enumerate(sales):
        design[k, [i, j]] = -1, 1
    fit = np.linalg.lstsq(design[:, 1:], np.log([s[3] / s[2] for s in sales]), rcond=None)[0]
    rows = [(days[i], days[j], x, y) for i, j, x, y in sales] + [(*apart, 1.0, 2.0)]
    got = tokens.price_index(spark.createDataFrame(rows, RESALES)).collect()
    assert [r.price_index for r in got[:4]] == pytest.approx([100 * math.exp(level) for level in (0, *fit)])
    assert [(r.price_index, r.resales) for r in got[4:]] == [(None, 1)] * 2
