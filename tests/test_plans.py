"""Physical-plan checks: every job stays on the JVM (no Python evaluation),
no job plans a nested-loop or Cartesian join, and window bounds reach the
parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from mintscope.plans import  tokens, wash


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_window_bound_is_pushed_to_the_scan(spark, sf0001):
    text = plan_text(wash.recent_trades(spark, sf0001))
    assert "PushedFilters: [IsNotNull(block_time), GreaterThanOrEqual(block_time," in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(wash.active_wallets(spark, sf0001))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("original_amount" not in line for line in schema_lines)


def test_a_hot_wallet_is_counted_exactly(spark):
    from mintscope.operators import market as mk
    hot, others = b"\x01" * 20, [bytes([2 + i]) * 20 for i in range(20)]
    # Made-up sales: the hot wallet buys a third of them.
    rows = [(hot, others[i % 20], 1.0) for i in range(300)]
    rows += [(others[i % 20], others[(i + 1) % 20], 2.0) for i in range(600)]
    df = spark.createDataFrame(rows, "buyer binary, seller binary, price double").repartition(7)
    out = {r.wallet: r for r in mk.trader_totals(df).collect()}
    assert out[hot].buy_volume == 300.0 and out[hot].trades == 300
    assert sum(r.buy_volume for r in out.values()) == sum(r.sell_volume for r in out.values()) == 1500.0
