"""Session settings the jobs rely on, and where they keep what they write."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Timestamps in the chain tables are UTC instants; every day bucket and
# minute bucket in this package is a UTC one.
UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that day and minute buckets are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write and for streaming checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. Where that is unset the
    session's warehouse folder is used, which a cluster also points at shared
    storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at shared storage."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = storage_root(spark) + "/checkpoints"
    sc.setCheckpointDir(path)
    return path


def scope_of(source: str) -> str:
    """Short stable tag of a source folder, so that tables written from
    different inputs never share a location."""
    norm = os.path.normpath(source)
    return os.path.basename(norm).replace(".", "_") + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]


def table_path(spark: SparkSession, name: str, source: str) -> str:
    """Location of the written table ``name`` derived from ``source``."""
    return f"{storage_root(spark)}/mintscope/{scope_of(source)}/{name}"
