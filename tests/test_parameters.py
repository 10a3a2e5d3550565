"""Parameters of the jobs and what they do with values out of range."""

from __future__ import annotations

from mintscope.plans import wash
from mintscope.sources.loading import conform


def test_values_that_do_not_fit_make_the_row_invalid(spark):
    tokens = spark.createDataFrame([(bytearray(20), "A", 18), (bytearray(20), "B", 1 << 40)],
                                   "contract_address binary, symbol string, decimals long")
    checked, _ = conform(tokens, "erc20_tokens")
    assert {r.symbol: (r.decimals, r.row_valid) for r in checked.collect()} == {"A": (18, True), "B": (None, False)}


def test_a_token_id_with_a_line_end_is_invalid(spark):
    rows = [(1, bytearray(32), bytearray(20), "12"), (2, bytearray(32), bytearray(20), "12\n")]
    checked, _ = conform(spark.createDataFrame(
        rows, "trade_id long, tx_hash binary, token_address binary, token_id string"), "market_tokens")
    assert {r.trade_id: r.row_valid for r in checked.collect()} == {1: True, 2: False}


def test_a_replay_leaves_the_current_funders(spark, sf0001):
    wash.wallet_funders(spark, sf0001)
    before = spark.table("wallet_funders").count()
    wash.wash_trades_replay(spark, sf0001, as_of="2022-06-10T00:00:00+00:00").count()
    assert spark.table("wallet_funders").count() == before


def test_a_daily_run_without_trades_returns_no_rows(spark, sf0001):
    assert wash.wash_trades_incremental(spark, sf0001, as_of="2031-01-01T00:00:00+00:00").count() == 0
