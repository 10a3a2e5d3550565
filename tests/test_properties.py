"""Invariants of the jobs on the sf0.01 tables, and properties of the exact
arithmetic helpers checked against Python integers."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mintscope.functions import digits_sort_key, exact_quotient, registry_edition, registry_project
from mintscope.plans import  market, wash


def test_flagging_keeps_every_window_trade(spark, sf001):
    flagged = wash.wash_trades_lumen(spark, sf001)
    window = wash.recent_trades(spark, sf001, platform="lumen")
    assert flagged.count() == window.count()
    rules = [F.col(f"{r}_filter") for r in ("mt", "sb", "lv", "hp", "wf", "mn")]
    any_of = rules[0]
    for r in rules[1:]:
        any_of = any_of | r
    assert flagged.where(F.col("any_filter") != any_of).count() == 0
    assert flagged.where(F.col("any_filter") != (F.size("wash_filters") > 0)).count() == 0
    assert flagged.where(F.col("mt_filter").isNull() | F.col("hp_filter").isNull()).count() == 0


def test_each_rule_flags_some_trades_and_clears_others(spark, sf001):
    for job in (wash.wash_trades_lumen, wash.wash_trades_quartz):
        flagged = job(spark, sf001)
        total = flagged.count()
        counts = flagged.agg(*[F.count(F.when(F.col(f"{r}_filter"), 1)).alias(r)
                               for r in ("mt", "sb", "lv", "wf", "any")]).collect()[0]
        for rule in ("mt", "sb", "lv", "wf", "any"):
            assert 0 < counts[rule] < total, (job.__name__, rule)
    hp = wash.wash_trades_lumen(spark, sf001).where("hp_filter").count()
    assert hp > 0


def test_buy_volume_equals_sell_volume(spark, sf001):
    totals = market.trader_totals(spark, sf001).agg(F.sum("buy_volume").alias("b"),
                                                    F.sum("sell_volume").alias("s"),
                                                    F.sum("trades").alias("n")).collect()[0]
    assert abs(totals.b - totals.s) <= 1e-9 * max(1.0, abs(totals.b))
    assert totals.n == 2 * market.market_trades(spark, sf001).count()


digits = st.integers(min_value=0, max_value=10**77).map(str)


@settings(max_examples=25, deadline=None)
@given(st.lists(digits, min_size=1, max_size=12))
def test_token_ids_sort_as_numbers(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r.id for r in df.orderBy(digits_sort_key(F.col("id"))).collect()]
    assert got == sorted(ids, key=int)


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=-(10**30), max_value=10**30), st.integers(min_value=1, max_value=10**6))
def test_exact_quotient_truncates_like_integers(spark, a, n):
    row = spark.createDataFrame([(Decimal(a), n)], "a decimal(38,0), n bigint") \
        .select(exact_quotient(F.col("a"), F.col("n")).alias("q")).collect()[0]
    expected = abs(a) // n * (1 if a >= 0 else -1)
    assert int(row.q) == expected


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=2**62))
def test_registry_ids_split_like_divmod(spark, n):
    row = spark.createDataFrame([(str(n),)], "id string").select(
        registry_project(F.col("id")).alias("p"), registry_edition(F.col("id")).alias("e")).collect()[0]
    assert (row.p, row.e) == divmod(n, 10**6)
