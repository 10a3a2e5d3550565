"""Allow and block rules on hosts and paths, applied with a sort-merge range join.

A host written backwards, ``org/example/www/``, begins with the backwards name of
every domain above it. Each rule thus covers one interval of the sorted hosts,
and two intervals are either nested or apart. Rules and URLs are dealt to ranges
of that order and read in order; a stack holds the rules whose interval is
open, and each URL is compared with these only.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.gathering import map_batches, table

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
UNMATCHED = "allow"
BOUND_SAMPLE = 10_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; empty for a null or a URL without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def backwards(host: Column) -> Column:
    """``www.example.org`` as ``org/example/www/``. No host holds a ``/``."""
    return F.when(host == "", F.lit("")).otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/")))


def _bounds(keys: DataFrame, parts: int) -> list[bytes]:
    """Keys that cut ``keys`` into about ``parts`` equal ranges, taken from the
    ``BOUND_SAMPLE`` rows with the smallest hashes. They only deal out work."""
    drawn = keys.select("key", "tie").orderBy(F.xxhash64("key", "tie")).limit(BOUND_SAMPLE).collect()
    drawn = sorted((r["key"] or "").encode() + b"\0" + str(r["tie"]).encode() for r in drawn)
    return sorted({drawn[len(drawn) * i // parts] for i in range(1, parts)}) if drawn else []


def judge(urls: DataFrame, rules: DataFrame, unmatched: str = UNMATCHED) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for every row of ``urls``.

    ``urls`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``. A rule fits its host and all hosts below it if the URL's path
    starts with the rule's. Of several, the longest (host and path together)
    wins, then the longest host, then the first by path and verdict. Without a
    rule the verdict is ``unmatched`` and ``rule`` is null. Null or empty rule
    hosts fit nothing, a null rule path fits every path, and repeated rows are
    judged each for itself.
    """
    spark = urls.sparkSession
    urls = urls.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("key", backwards(F.col("host"))).withColumn("tie", F.xxhash64("page_id", "path"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _bounds(urls, parts)
    order = "part int, key string, kind int, tie long, page_id long, host string, path string, verdict string"

    def deal_urls(batches):
        for batch in batches:
            keys = zip(batch.column("key").to_pylist(), batch.column("tie").to_pylist())
            part = [bisect_right(bounds, k.encode() + b"\0" + str(t).encode()) for k, t in keys]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *batch.columns],
                                             ["part", *batch.schema.names])

    def deal_rules(batches):
        for batch in batches:
            rows = [row | {"part": part} for row in batch.to_pylist()
                    for part in range(bisect_right(bounds, row["key"].encode()),
                                      bisect_right(bounds, row["key"].encode() + b"\xff") + 1)]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("part", pa.int32()), *((f.name, f.type) for f in batch.schema)]))

    rules = (rules.where("host <> ''")
             .select(backwards(F.lower("host")).alias("key"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("tie"),
                     F.lit(None).cast("long").alias("page_id"), F.lower("host").alias("host"),
                     F.coalesce("path", F.lit("")).alias("path"), "verdict"))
    urls = urls.select("key", F.lit(1).alias("kind"), "tie", F.col("page_id").cast("long").alias("page_id"),
                       "host", "path", F.lit(None).cast("string").alias("verdict"))
    dealt = map_batches(urls, deal_urls, order).unionByName(map_batches(rules, deal_rules, order))

    def sweep(batches):
        part, open_rules = None, []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["part"] != part:
                    part, open_rules = row["part"], []
                while open_rules and not row["key"].startswith(open_rules[-1]["key"]):
                    open_rules.pop()
                if row["kind"] == 0:
                    open_rules.append(row)
                    continue
                fit = [r for r in open_rules if row["path"].startswith(r["path"])]
                best = min(fit, default=None, key=lambda r: (-len(r["host"]) - len(r["path"]), -len(r["host"]),
                                                             r["path"], r["verdict"] or ""))
                out.append((row["page_id"], row["host"], row["path"], best and best["host"] + best["path"],
                            best["verdict"] if best else unmatched))
            names = ["page_id", "host", "path", "rule", "verdict"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], pa.string() if k else pa.int64()) for k in range(5)], names)

    return map_batches(dealt.repartition(parts, "part").sortWithinPartitions("part", "key", "kind"), sweep,
                       "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the default rules on the URL of every row of ``pages``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(table(spark, root, "pages"), rules)
