"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("nft_trades", "market_payments", "market_tokens", "chain_txs", "call_traces",
          "nft_transfers", "decoded_calls", "royalty_updates", "address_labels",
          "erc20_tokens", "nft_collections", "usd_prices")


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(value, digits: int = 6):
    """A hashable, type-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return str(int(value)) if value == value.to_integral_value() else str(value.normalize())
    if isinstance(value, int):
        return str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return "|".join("" if v is None else str(norm(v)) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def _split(row):
    exact = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def same_rows(a: Counter, b: Counter, rel: float = 1e-9) -> bool:
    """Multiset equality, with doubles equal up to a relative tolerance
    (sums of doubles depend on the order they are added in)."""
    if a == b:
        return True
    if sum(a.values()) != sum(b.values()):
        return False
    key = lambda r: (repr(r[0]), r[1])
    left = sorted((_split(r) for r in a.elements()), key=key)
    right = sorted((_split(r) for r in b.elements()), key=key)
    for (ea, fa), (eb, fb) in zip(left, right):
        if ea != eb or len(fa) != len(fb):
            return False
        if not all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(fa, fb)):
            return False
    return True


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"
