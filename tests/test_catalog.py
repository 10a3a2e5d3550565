"""Published tables: named, replaceable, and safe for earlier readers."""

from __future__ import annotations

import pytest

from mintscope.plans import market, wash
from mintscope.sources import publish, shared_table


def test_republishing_keeps_earlier_readers_whole(spark):
    first = publish(spark.createDataFrame([(1,), (2,)], "v int"), "republished", "catalog-test")
    second = publish(spark.createDataFrame([(3,)], "v int"), "republished", "catalog-test")
    assert sorted(r.v for r in first.collect()) == [1, 2]
    assert [r.v for r in second.collect()] == [3]
    assert [r.v for r in spark.table("republished").collect()] == [3]


def test_venue_audits_built_together_both_evaluate(spark, sf0001):
    lumen = wash.wash_trades_lumen(spark, sf0001)
    quartz = wash.wash_trades_quartz(spark, sf0001)
    assert lumen.count() > 0 and quartz.count() > 0


def test_shared_table_is_built_once_per_input_and_parameters(spark, tmp_path):
    root, built = str(tmp_path), []
    spark.range(3).write.parquet(f"{root}/numbers.parquet")

    def total(cutoff):
        def build():
            built.append(cutoff)
            return spark.read.parquet(f"{root}/numbers.parquet").where(f"id < {cutoff}").selectExpr("count(*) as n")
        return shared_table(spark, root, "total", ("numbers",), build, cutoff)

    first = total(10)
    assert first.first().n == total(10).first().n == 3 and built == [10]
    assert total(2).first().n == 2 and total(10).first().n == 3 and built == [10, 2]
    spark.range(5).write.mode("append").parquet(f"{root}/numbers.parquet")
    assert total(10).first().n == 8 and built == [10, 2, 10]
    assert first.first().n == 3
    assert spark.table("total").first().n == 8


def test_a_build_that_fails_leaves_no_table(spark, tmp_path):
    root = str(tmp_path)
    spark.range(3).write.parquet(f"{root}/numbers.parquet")
    numbers = spark.read.parquet(f"{root}/numbers.parquet")
    with pytest.raises(Exception, match="made to fail"):
        shared_table(spark, root, "halted", ("numbers",),
                     lambda: numbers.selectExpr("if(id = 2, raise_error('made to fail'), id) as id"))
    assert shared_table(spark, root, "halted", ("numbers",), lambda: numbers).count() == 3


def test_later_jobs_read_the_shared_tables(spark, sf0001):
    def files(df):
        return " ".join(df.inputFiles())

    wash.wash_trades_lumen(spark, sf0001)
    market.market_trades(spark, sf0001)
    assert "chain_txs" not in files(wash.wash_trades(spark, sf0001, "quartz"))
    assert "nft_trades" not in files(wash.wash_trades(spark, sf0001, "quartz"))
    for report in (market.market_daily_stats, market.market_top_trades, market.market_top_traders,
                   market.market_trade_feed, market.trader_totals):
        assert "chain_txs" not in files(report(spark, sf0001))
