"""Small results of fixed size gathered from all partitions, and stored tables."""

from __future__ import annotations

import tempfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import reduce, wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.sources.catalog import snapshot

FILTER_BITS = 24
_shipped: set[str] = set()


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """``df.mapInArrow`` with this package sent along, so that it need not be
    installed on the executors.

    Spark keeps Python workers for later tasks. After each task they return the
    memory it freed, so that an idle worker holds none of it.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = f"{tempfile.mkdtemp(prefix='mintscope-')}/mintscope.zip"
        with zipfile.ZipFile(archive, "w") as file:
            for source in sorted(package.rglob("*.py")):
                file.write(source, source.relative_to(package.parent))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)

    @wraps(function)
    def run(batches):
        yield from function(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run, schema)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    return snapshot(df, columnar=True)


def _packed(array: np.ndarray) -> dict:
    return {"kind": [array.dtype.str], "shape": [list(array.shape)], "data": [zlib.compress(array.tobytes(), 1)]}


def _unpacked(kind: str, shape: list[int], data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=kind).reshape(shape)


def sum_arrays(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
               combine=np.add, finish: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray | None:
    """Run ``count`` on every partition and combine the arrays it returns.

    All arrays have the same fixed size, whatever the input. They are combined
    on the executors in two levels; the caller receives one array, to which
    ``finish`` was applied there. None if there are no partitions.
    """
    schema = pa.schema([("kind", pa.string()), ("shape", pa.list_(pa.int64())), ("data", pa.binary())])

    def pack(batches):
        yield pa.RecordBatch.from_pydict(_packed(count(batches)), schema=schema)

    def merge(last: bool):
        def run(rows: pa.Table) -> pa.Table:
            total = reduce(combine, (_unpacked(*(value.as_py() for value in row))
                                     for row in zip(*(rows[name] for name in schema.names))))
            return pa.Table.from_pydict(_packed(finish(total) if last and finish else total), schema=schema)
        return run

    layout = "kind string, shape array<long>, data binary"
    parts = map_batches(df, pack, layout)
    level = max(int(df.rdd.getNumPartitions() ** 0.5), 1)
    parts = (parts.withColumn("slot", F.pmod(F.spark_partition_id(), F.lit(level)))
             .groupBy("slot").applyInArrow(merge(False), layout)
             .withColumn("slot", F.lit(0)).groupBy("slot").applyInArrow(merge(True), layout))
    found = parts.first()
    return None if found is None else _unpacked(*found)


def key_filter(df: DataFrame, column: str) -> np.ndarray:
    """A bit for every value of a long column, in a table of fixed size (2 MB).

    ``may_hold`` tells which values can be in the column: it never misses one
    that is, and lets through a share of the others that grows as the table
    fills. It cuts a large table down before an exact join.
    """
    def mark(batches):
        bits = np.zeros(1 << FILTER_BITS, dtype=bool)
        for batch in batches:
            keys = batch.column(0).drop_null().to_numpy(zero_copy_only=False)
            bits[_slots(keys)] = True
        return np.packbits(bits)

    found = sum_arrays(df.select(column), mark, np.bitwise_or)
    return np.zeros(1 << FILTER_BITS >> 3, dtype=np.uint8) if found is None else found


def _slots(keys: np.ndarray) -> np.ndarray:
    spread = keys.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key can be among those that ``key_filter`` saw."""
    slot = _slots(keys)
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
