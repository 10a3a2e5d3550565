"""Modes of the change-log reducer."""

from __future__ import annotations

from mintscope.operators.changelog import latest_values


def log(spark):
    # Made-up updates: (scope, key, block, value).
    rows = [("r", 1, 10, "a"), ("r", 1, 20, "b"), ("r", 1, 20, "c"),
            ("r", 2, 10, "d"), ("r", 3, 20, "e"), ("s", 4, 10, "f")]
    return spark.createDataFrame(rows, "scope string, k int, block int, v string")


def test_one_keeps_a_single_newest_row(spark):
    out = latest_values(log(spark), ["scope", "k"], ["block", "v"]).collect()
    assert sorted((r.k, r.v) for r in out) == [(1, "c"), (2, "d"), (3, "e"), (4, "f")]


def test_ties_keeps_every_row_of_the_newest_value(spark):
    out = latest_values(log(spark), ["scope", "k"], "block", "ties").collect()
    assert sorted((r.k, r.v) for r in out) == [(1, "b"), (1, "c"), (2, "d"), (3, "e"), (4, "f")]


def test_block_matches_any_keys_newest_value_within_scope(spark):
    out = latest_values(log(spark), ["scope", "k"], "block", "block", scope=["scope"]).collect()
    got = sorted((r.k, r.v) for r in out)
    # Block 20 is the newest of keys 1 and 3, so its rows come twice; block 10
    # is the newest of key 2 only (key 4's block 10 is in another scope).
    assert got == [(1, "a"), (1, "b"), (1, "b"), (1, "c"), (1, "c"), (2, "d"), (3, "e"), (3, "e"), (4, "f")]
    once = latest_values(log(spark), ["scope", "k"], "block", "block", scope=["scope"], repeat=False)
    assert once.count() == 6
