"""The daily jobs on tables that grow, change and lose rows. The tables are cut
from the smallest test tables; added rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from mintscope.operators import funding, trades as tr
from mintscope.plans import wash
from mintscope.sources import Tables, maintained_table, read_days, replace_since
from mintscope.sources.tables import SCHEMAS
from tests.compare import norm, spark_rows
from tests.frames import addr, h, table, ts


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    """A copy of the smallest tables that a test may change."""
    for name in SCHEMAS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def replace(spark, root, name, change):
    rows = change(spark.read.parquet(f"{root}/{name}.parquet")).toPandas()
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_days_are_replaced_and_emptied(spark, tmp_path):
    path = f"{tmp_path}/days"

    def run(rows, since):
        frame = spark.createDataFrame(rows, "place string, day string, n int").withColumn("day", F.to_date("day"))
        replace_since(frame, path, "day", since, by=("place",))
        return sorted((r.place, str(r.day), r.n) for r in read_days(spark, path).collect())

    first = [("a", "2024-01-01", 1), ("a", "2024-01-02", 2), ("b", "2024-01-02", 3), ("a", "2024-01-03", 4)]
    assert run(first, "2024-01-01") == sorted(first)
    second = [("a", "2024-01-02", 5), ("a", "2024-01-02", 5), ("c", "2024-01-04", 6)]
    want = sorted([first[0], *second])  # b has no rows any more on the 2nd, nor a on the 3rd
    assert run(second, "2024-01-02") == want
    assert run(second, "2024-01-02") == want
    assert run([("b", "2024-01-02", 7)], "2024-01-02") == [first[0], ("b", "2024-01-02", 7)]


def test_each_day_of_the_audit_comes_from_the_last_run_that_covered_it(spark, folder):
    early, late = "2022-07-20T00:00:00+00:00", "2022-08-01T00:00:00+00:00"
    first = spark_rows(wash.wash_trades_incremental(spark, folder, early))
    busy = (spark.read.parquet(f"{folder}/nft_trades.parquet")
            .where("platform = 'lumen' and block_time >= '2022-07-05'").groupBy(F.to_date("block_time").alias("d"))
            .count().orderBy("d").first().d)
    replace(spark, folder, "nft_trades",
            lambda t: t.where(~((F.col("platform") == "lumen") & (F.to_date("block_time") == F.lit(busy)))))
    second = spark_rows(wash.wash_trades_incremental(spark, folder, late))
    columns = wash.wash_trade_history(spark, folder).columns
    day, venue = columns.index("day"), columns.index("platform")
    assert any(row[day] == norm(busy) and row[venue] == "lumen" for row in first)
    want = Counter({row: n for row, n in first.items() if row[day] < "2022-07-02"}) + second
    assert spark_rows(wash.wash_trade_history(spark, folder)) == want


def test_funders_are_kept_up_to_date_from_new_transactions_alone(spark, folder):
    def full():
        t = Tables(spark, folder)
        return spark_rows(funding.first_funders(t.chain_txs, t.address_labels))

    assert spark_rows(wash.first_funders(spark, folder)) == full()
    wallet = spark.read.parquet(f"{folder}/chain_txs.parquet").where("recipient is not null").first().recipient
    older = table(spark, "chain_txs", [
        {"hash": h(k), "block_number": 1, "block_time": ts("2001-01-01T00:00:00"), "sender": addr(77 + k),
         "recipient": to, "value": 1, "success": True, "data": b""} for k, to in ((1, bytes(wallet)), (2, addr(5)))])
    older.write.mode("append").parquet(f"{folder}/chain_txs.parquet")
    assert spark_rows(wash.first_funders(spark, folder)) == full()
    assert wash.first_funders(spark, folder).where(F.col("funder") == addr(78)).count() == 1

    label = table(spark, "address_labels", [{"address": addr(78), "kind": "exchange", "label": "made up"}])
    label.write.mode("append").parquet(f"{folder}/address_labels.parquet")
    assert spark_rows(wash.first_funders(spark, folder)) == full()
    assert wash.first_funders(spark, folder).where(F.col("funder") == addr(78)).count() == 0


def test_a_maintained_table_reads_only_what_was_added(spark, tmp_path):
    root, read = str(tmp_path), []
    spark.range(10).write.parquet(f"{root}/numbers.parquet")
    spark.range(1).write.parquet(f"{root}/rules.parquet")

    def total(rows):
        read.append(rows.count())
        return rows.agg(F.sum("id").alias("n"))

    def current():
        return maintained_table(spark, root, "sum", "numbers", ("rules",), total,
                                lambda held, rows: total(rows).union(held).agg(F.sum("n").alias("n")), "id long").first().n

    assert (current(), current()) == (45, 45) and read == [10]
    spark.range(100, 102).write.mode("append").parquet(f"{root}/numbers.parquet")
    assert current() == 246 and read == [10, 2]
    spark.range(1).write.mode("append").parquet(f"{root}/rules.parquet")
    assert current() == 246 and read == [10, 2, 12]
    spark.range(3).write.mode("overwrite").parquet(f"{root}/numbers.parquet")
    assert current() == 3 and read == [10, 2, 12, 3]


def test_trades_between_the_audits_windows_make_rings(spark):
    a, b, c, d, e = map(addr, range(1, 6))
    rows = [(b, a, 1.0, True, False), (b, c, None, False, True), (a, b, 2.0, True, True), (d, d, 5.0, True, False),
            (e, a, 9.0, False, False)]
    frame = spark.createDataFrame(rows, "buyer binary, seller binary, usd_amount double, sb_filter boolean, wf_filter boolean")
    from mintscope.operators.wash import trading_rings
    got = {bytes(r[0]): (bytes(r[1]), *r[2:]) for r in trading_rings(frame).collect()}
    assert got == {**{w: (a, 3, 3, 3.0) for w in (a, b, c)}, d: (d, 1, 1, 5.0)}


def test_money_is_followed_back_to_its_root(spark):
    a, b, c, x, y, z = map(addr, range(1, 7))
    funders = spark.createDataFrame([(a, b), (b, c), (x, y), (y, z), (z, y)], "wallet binary, funder binary")
    wallets = spark.createDataFrame([(w,) for w in (a, b, x, z, addr(9))], "wallet binary")
    got = {bytes(r[0]): (bytes(r[1]), *r[2:]) for r in funding.funding_roots(wallets, funders).collect()}
    assert got == {a: (c, 2, False, 2), b: (c, 1, False, 2), x: (y, 1, True, 2), z: (y, 0, True, 2),
                   addr(9): (addr(9), 0, False, 1)}


def test_listed_senders_are_dropped_where_transactions_are_read(spark, sf0001):
    t = Tables(spark, sf0001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = funding.exclude_listed(t.chain_txs, "sender", funding.labelled(t.address_labels, funding.NOT_FUNDERS))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert tr.active_wallets(t.nft_trades).count() > 0
