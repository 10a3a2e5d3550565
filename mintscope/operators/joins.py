"""Cutting a chain-wide table down to the keys a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key sets of at most this many distinct values are broadcast: half a million
# 32-byte hashes are about 16 MB per executor.
MAX_BROADCAST_KEYS = 500_000


def probe_keys(keys: DataFrame, key: str,
               max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> tuple[DataFrame, bool]:
    """The distinct non-NULL values of ``keys[key]`` as column ``_key``, and
    whether there are at most ``max_broadcast_keys`` of them.

    The raw rows are counted first, which needs no shuffle and bounds the
    distinct count from above; only when those are too many are the distinct
    keys counted. The counts evaluate ``keys``, which should be cheap to compute or a snapshot.
    """
    present = keys.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
    distinct = present.distinct()
    fits = present.count() <= max_broadcast_keys or distinct.count() <= max_broadcast_keys
    return distinct, fits


def key_set(keys: DataFrame, key: str, max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """The distinct keys of ``probe_keys``, marked for broadcast when they fit."""
    distinct, fits = probe_keys(keys, key, max_broadcast_keys)
    return F.broadcast(distinct) if fits else distinct


def keep_matching(df: DataFrame, column: str, keys: DataFrame, key: str | None = None,
                  max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the non-NULL values of
    ``keys[key]`` (a semi join: rows are never repeated).

    Jobs look up a few sales, wallets or swap transactions in tables that
    hold the whole chain. When the key set is small enough (``key_set``) it
    is broadcast, so ``df`` is filtered where it is read and never shuffled;
    beyond that both sides are shuffled on the key. With ``key`` None,
    ``keys`` is a ready ``key_set``, so that several lookups share one
    probe.
    """
    ks = keys if key is None else key_set(keys, key, max_broadcast_keys)
    return df.join(ks, F.col(column) == F.col("_key"), "left_semi")
