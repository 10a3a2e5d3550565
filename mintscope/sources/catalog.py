"""Publishing results as named tables that later jobs read."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.session import ensure_checkpoint_dir, storage_root, table_path


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` (replacing any earlier one) and return the
    named table, so that downstream jobs read it by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish(df: DataFrame, name: str, source: str | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` as parquet in the shared storage folder and register
    the written copy under ``name``.

    Writing cuts the lineage: readers of ``name`` scan the written files
    instead of recomputing the plan, and a lost executor does not send them
    back to the source tables. ``source`` scopes the location so that results
    of different inputs never overwrite one another.

    Each publish writes a new version folder under the table's location and
    points ``name`` at it. Replacing a table in place would delete files that
    a DataFrame built on the earlier version still lists, and two runs
    publishing at once would write into each other; with versions, both keep
    reading a complete copy. Earlier versions are left in place.
    """
    spark: SparkSession = df.sparkSession
    path = f"{table_path(spark, name, source or 'default')}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = spark.read.parquet(path).select(*df.columns)
    written.createOrReplaceTempView(name)
    return spark.table(name)


def snapshot(df: DataFrame, columnar: bool = False) -> DataFrame:
    """Compute ``df`` once into the shared storage folder and return the
    stored copy.

    Used for intermediate results that several branches of a job read (the
    audit window, the registry call log, the router calls): the source
    tables are scanned once instead of once per branch, and a lost executor
    does not send the readers back to the source tables.

    ``columnar`` stores a parquet copy, so each branch reads only the
    columns it needs and pushes its filters into the scan; worth its file
    overhead for large intermediates. Otherwise Spark's reliable checkpoint
    (in the checkpoint folder) holds the rows, which is cheaper for small
    logs read whole.
    """
    spark: SparkSession = df.sparkSession
    if not columnar:
        ensure_checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    path = f"{storage_root(spark)}/mintscope/_snapshots/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


@cache
def code_version() -> str:
    """A short text that changes with the code that computes results."""
    digest = hashlib.sha1()
    for part in ("functions", "operators", "plans", "sources"):
        for entry in sorted((resources.files("mintscope") / part).iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".py"):
                digest.update(entry.read_bytes())
    return digest.hexdigest()[:12]


def input_files(spark: SparkSession, root: str, tables: tuple[str, ...]) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of the files of ``tables`` in
    ``root``. File contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load([f"{root.rstrip('/')}/{name}.parquet" for name in tables])
            .select("path", "length", "modificationTime"))


def input_state(spark: SparkSession, root: str, tables: tuple[str, ...]) -> str:
    """A short text that changes when a file of ``tables`` in ``root`` is added,
    removed or rewritten."""
    found = input_files(spark, root, tables).agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"


def _finished(spark: SparkSession, base: str, key: str) -> str | None:
    """Location of the newest complete copy with this ``key``."""
    copies = read_if_exists(spark, f"{base}/copies")
    last = copies and copies.where(F.col("key") == key).orderBy(F.col("written").desc()).first()
    return last["path"] if last else None


def _finish(df: DataFrame, base: str, name: str, key: str, parameters: str = "",
            files: DataFrame | None = None) -> DataFrame:
    """Write a copy and, once it is complete, add it to the list of copies.
    ``files`` are the input files that it covers, stored beside it."""
    spark, path = df.sparkSession, f"{base}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if files is not None:
        files.write.parquet(f"{path}-files")
    (spark.range(1).select(F.lit(name).alias("name"), F.lit(parameters).alias("parameters"), F.lit(key).alias("key"),
                           F.lit(path).alias("path"), F.current_timestamp().alias("written"))
     .write.mode("append").parquet(f"{base}/copies"))
    return spark.read.schema(df.schema).parquet(path)


def shared_table(spark: SparkSession, root: str, name: str, tables: tuple[str, ...],
                 build: Callable[[], DataFrame], *parameters) -> DataFrame:
    """The table ``name`` derived from ``tables`` in ``root``: written once and
    read by every job that needs it, in this application and later ones.

    It is built again when an input file, the code that computes results or one
    of ``parameters`` (cutoff times, for example) differs from every stored copy.
    A list of finished copies is kept next to them and extended only after a copy
    is complete, so a stopped job leaves nothing that others would read. Copies
    are never changed; readers of an earlier one keep it. ``superseded`` tells
    which are no longer used.
    """
    given = repr(tuple(map(str, parameters)))
    key = f"{code_version()} {input_state(spark, root, tables)} {given}"
    base = table_path(spark, f"shared/{name}", root)
    path = _finished(spark, base, key)
    held = read_if_exists(spark, path) if path else None
    if held is None:
        held = _finish(build(), base, name, key, given)
    return publish_view(held, name)


def superseded(spark: SparkSession, root: str) -> DataFrame:
    """``name``, ``path`` and ``written`` of stored copies that a newer one for the
    same parameters has replaced. Nothing here deletes them: a job may still be
    reading one. Remove their folders once no job older than the newer copy runs.
    """
    copies = read_if_exists(spark, table_path(spark, "shared/*/copies", root))
    if copies is None:
        return spark.createDataFrame([], "name string, path string, written timestamp")
    newest = copies.groupBy("name", "parameters").agg(F.max("written").alias("newest"))
    return copies.join(newest, ["name", "parameters"]).where("written < newest").select("name", "path", "written")


def maintained_table(spark: SparkSession, root: str, name: str, growing: str, others: tuple[str, ...],
                     build: Callable[[DataFrame], DataFrame],
                     merge: Callable[[DataFrame, DataFrame], DataFrame], schema) -> DataFrame:
    """A stored aggregate ``name`` over the table ``growing``, kept up to date.

    If files were only added to ``growing`` since the last copy, they alone are
    read, and ``merge(copy, added rows)`` gives the next copy. If a file is gone or
    changed, or the tables ``others`` or the code changed, ``build(all rows)`` starts
    afresh. ``merge`` must give what ``build`` gives for all rows together.
    """
    key = f"{code_version()} {input_state(spark, root, others)}"
    base = table_path(spark, f"shared/{name}", root)
    files = snapshot(input_files(spark, root, (growing,)))
    path = _finished(spark, base, key)
    if path:
        held, seen = spark.read.parquet(path), spark.read.parquet(f"{path}-files")
        if seen.exceptAll(files).isEmpty():
            added = [row["path"] for row in files.exceptAll(seen).select("path").collect()]
            if not added:
                return held
            return _finish(merge(held, spark.read.schema(schema).parquet(*added)), base, name, key, files=files)
    rows = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{growing}.parquet")
    return _finish(build(rows), base, name, key, files=files)


EMPTIED = "_emptied"


def replace_since(df: DataFrame, path: str, day: str, since, by: tuple[str, ...] = ()) -> None:
    """Replace what the table at ``path`` holds from the date ``since`` on with ``df``.

    The table is partitioned by ``by`` and ``day``. Earlier days stay. A partition
    that has no rows any more is overwritten with a single marked row, which
    ``read_days`` leaves out; running again gives the same table.
    """
    held, keys = read_if_exists(df.sparkSession, path), [*by, day]
    rows = df.withColumn(EMPTIED, F.lit(None).cast("boolean"))
    if held is not None:
        stale = held.where(F.col(day) >= F.lit(since)).select(*keys).distinct().join(
            df.select(*keys).distinct(), keys, "left_anti")
        rows = rows.unionByName(snapshot(stale).withColumn(EMPTIED, F.lit(True)), allowMissingColumns=True)
    # Rebalance rather than repartition: adaptive execution splits a day
    # holding a large share of the rows over several writers.
    (rows.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table that ``replace_since`` keeps."""
    return spark.read.parquet(path).where(F.col(EMPTIED).isNull()).drop(EMPTIED)
