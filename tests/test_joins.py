"""Cutting a large table down to a key set, broadcast or shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from mintscope.operators.joins import keep_matching


def _big(spark):
    # A hot key carrying a third of the rows, NULL keys and repeated rows.
    rows = [(b"\x01" if i % 3 == 0 else bytes([i % 50 + 2]), i) for i in range(900)]
    rows += [(None, 1000), (None, 1001), (b"\x05", 7), (b"\x05", 7)]
    return spark.createDataFrame(rows, "k binary, v bigint")


def _keys(spark):
    # Repeated and NULL keys must neither repeat nor match rows.
    return spark.createDataFrame([(b"\x01",), (b"\x01",), (b"\x05",), (None,), (b"\xff",)],
                                 "key binary")


def _brute(big, keys):
    wanted = {r.key for r in keys.collect() if r.key is not None}
    return sorted((r.k, r.v) for r in big.collect() if r.k in wanted)


def test_broadcast_and_shuffled_paths_match_a_semi_join(spark):
    big, keys = _big(spark), _keys(spark)
    want = _brute(big, keys)
    small = keep_matching(big, "k", keys, "key")
    large = keep_matching(big, "k", keys, "key", max_broadcast_keys=1)
    assert sorted((r.k, r.v) for r in small.collect()) == want
    assert sorted((r.k, r.v) for r in large.collect()) == want
    assert small.columns == ["k", "v"]


def test_small_key_set_is_broadcast(spark):
    big = _big(spark).where(F.col("v") >= 0)
    plan = keep_matching(big, "k", _keys(spark), "key")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_repeated_keys_count_once_toward_the_broadcast_limit(spark):
    keys = spark.createDataFrame([(b"\x01",)] * 50 + [(b"\x05",)] * 50, "key binary")
    plan = keep_matching(_big(spark), "k", keys, "key", max_broadcast_keys=2)
    assert "BroadcastHashJoin" in plan._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.v for r in plan.collect()) == sorted(r.v for r in _big(spark).collect()
                                                         if r.k in (b"\x01", b"\x05"))


def test_empty_key_set_keeps_nothing(spark):
    keys = _keys(spark).where(F.lit(False))
    assert keep_matching(_big(spark), "k", keys, "key").count() == 0
