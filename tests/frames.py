"""Small typed frames for hand-worked cases. Every value in these tests is
made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from mintscope.sources.tables import SCHEMAS


def addr(n: int | str) -> bytes:
    """A made-up 20-byte address."""
    if isinstance(n, str):
        return bytes.fromhex(n)
    return n.to_bytes(20, "big")


def h(n: int) -> bytes:
    """A made-up 32-byte hash."""
    return n.to_bytes(32, "big")


def ts(text: str) -> dt.datetime:
    """A UTC instant from ISO text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A frame with the declared schema of ``name``; missing columns are NULL."""
    schema = SCHEMAS[name]

    def cell(field, value):
        if value is not None and isinstance(field.dataType, T.DecimalType):
            return Decimal(value)
        return value

    data = [tuple(cell(f, r.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


class FolderTables:
    """Stand-in for ``Tables``: named frames, empty when not given."""

    def __init__(self, spark: SparkSession, **frames: list[dict]):
        self.spark = spark
        self.root = "unused"
        self._frames = {n: table(spark, n, rows) for n, rows in frames.items()}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = table(self.spark, name, [])
        return self._frames[name]
