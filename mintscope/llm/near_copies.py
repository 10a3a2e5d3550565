"""Groups of near-identical documents by the exact Jaccard similarity of their
word shingles, found with a grouped prefix join.

Two sets can only reach the threshold if they share a few elements among the
first ones of each, in any fixed order. Documents whose sets have the same size
and the same such prefix form one group, which the join handles as a unit;
groups that share a prefix element are expanded to their members, whose whole
sets are then compared. The order puts frequent shingles last, so a passage
that many documents quote hardly ever makes two of them a candidate pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.components import components
from mintscope.llm.gathering import key_filter, map_batches, may_hold, store, sum_arrays, table
from mintscope.llm.words import as_bytes, chunks, mix, shingles, split_words

FREQUENCY_BITS = 20


def _frequencies(size: int):
    """Count shingles in a table of fixed size."""
    def count(batches):
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            texts = as_bytes(batch.column(0))
            for low, high in chunks(texts):
                found, _ = shingles(split_words(texts[low:high]), size)
                total += np.bincount((found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64),
                                     minlength=len(total))
        return total
    return count


def _grades(counts: np.ndarray) -> np.ndarray:
    """Frequencies in steps of a quarter of a doubling."""
    return (4 * np.log2(counts + 1)).astype(np.uint8)


def _sets(batch, size: int):
    """Id and sorted distinct shingles of each document of a batch."""
    ids, texts = batch.column(0).to_pylist(), as_bytes(batch.column(1))
    for low, high in chunks(texts):
        found, first = shingles(split_words(texts[low:high]), size)
        for d in range(high - low):
            yield ids[low + d], np.unique(found[first[d]:first[d + 1]])


def _digest(values: np.ndarray) -> bytes:
    """128 bits that stand for a set, whatever its order."""
    return (int(mix(values + np.uint64(1)).sum(dtype=np.uint64)).to_bytes(8, "big")
            + int(mix(values ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)).to_bytes(8, "big"))


def _summaries(size: int, share: int, grade):
    """Size, digest, prefix and prefix digest of every document's set."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("prefix_digest", pa.binary()), ("prefix", pa.list_(pa.int64()))])

    def summarise(batches):
        for batch in batches:
            rows = []
            for key, values in _sets(batch, size):
                n = len(values)
                rank = grade.value[(values >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                keep = n - -(-share * n // 100) + 1 if n else 0
                prefix = values[np.argsort(rank, kind="stable")[:keep]]
                rows.append((key, n, _digest(values), _digest(prefix), prefix.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=f.type) for c, f in zip(zip(*rows), schema)]
                if rows else [pa.array([], type=f.type) for f in schema], schema=schema)
    return summarise


def _can_link(n, place, m, there, share: int):
    """Whether sets of ``n`` and ``m`` elements can reach the threshold if their first
    shared element stands at ``place`` and ``there``. All they share stands from
    there on, so each must have enough elements left."""
    least = F.ceil(share * (n + m) / (100 + share))
    return (100 * F.least(n, m) >= share * F.greatest(n, m)) & (n - place >= least) & (m - there >= least)


def _linked(docs: DataFrame, pairs: DataFrame, size: int, share: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets reach the threshold."""
    wanted = key_filter(pairs.select("a").union(pairs.select("b")), "a")
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)

    def sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(
                wanted.value, batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))))
            rows = [(key, values.tobytes()) for key, values in _sets(batch, size) if key is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], type=pa.int64()),
                                              pa.array([r[1] for r in rows], type=pa.binary())], ["id", "items"])

    held = store(map_batches(docs, sets, "id long, items binary"))
    both = (pairs.join(held.select(F.col("id").alias("a"), F.col("items").alias("x")), "a")
            .join(held.select(F.col("id").alias("b"), F.col("items").alias("y")), "b"))

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if 100 * min(len(x), len(y)) < share * max(len(x), len(y)):
                    keep.append(False)
                    continue
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= share * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return store(map_batches(both.select("a", "b", "x", "y"), compare, "a long, b long"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of linked documents for every row of ``docs``.

    Two documents are linked when the distinct ``words``-word shingles they
    share make up at least ``percent`` per cent of all they have together.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    for each row ``doc_id``, ``n_shingles`` (its set's size) and
    ``component_id``, the smallest ``doc_id`` that links lead to.

    A null, empty or blank text has an empty set and is linked with nothing.
    A text of fewer words has one shingle, the whole of it. Rows with the same
    ``doc_id`` count as one document and are linked if they have words. A row
    without ``doc_id`` cannot be named in a link; its component is null unless
    a row with the same set has an id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    grade = sum_arrays(docs.select("text"), _frequencies(words), finish=_grades)
    if grade is None:
        grade = np.zeros(1 << FREQUENCY_BITS, dtype=np.uint8)
    grade = spark.sparkContext.broadcast(grade)
    found = store(map_batches(
        docs, _summaries(words, percent, grade),
        "doc_id long, n_shingles long, digest binary, prefix_digest binary, prefix array<long>"))

    # Equal sets form a class, named by its smallest id; classes with equal
    # prefixes and sizes form a group, named by its smallest class.
    classes = store(found.where("n_shingles > 0").groupBy("digest", "n_shingles", "prefix_digest")
                    .agg(F.min("doc_id").alias("class_id")).where("class_id is not null"))
    groups = store(classes.groupBy("prefix_digest", "n_shingles")
                   .agg(F.min("class_id").alias("group_id"), F.count("*").alias("members")))
    members = classes.join(groups, ["prefix_digest", "n_shingles"]).select("class_id", "group_id", "n_shingles")
    elements = (found.select("doc_id", "prefix_digest", "n_shingles", "prefix")
                .join(groups.withColumnRenamed("group_id", "doc_id"), ["doc_id", "prefix_digest", "n_shingles"])
                .select(F.col("doc_id").alias("group_id"), "n_shingles", "members",
                        F.posexplode("prefix").alias("place", "element"))
                .repartition("element"))  # one shuffle serves both uses below
    # An element's leader is the group in which it stands first. That is the one
    # with the fewest rare elements of its own: among copies of one text, the text.
    leaders = (elements.groupBy("element").agg(F.min(F.struct("place", "group_id", "n_shingles")).alias("first"),
                                               F.sum("members").alias("n")).where("n > 1"))
    shared = store(elements.join(leaders, "element").select(
        "element", "place", "group_id", "n_shingles", F.col("first.group_id").alias("leader"),
        F.col("first.place").alias("there"), F.col("first.n_shingles").alias("m")))

    # Copies of one text mostly link to it, so comparing each with its leaders
    # settles a group of any size in about as many comparisons.
    near = (shared.where("group_id <> leader")
            .where(_can_link(F.col("n_shingles"), F.col("place"), F.col("m"), F.col("there"), percent))
            .select(F.col("leader").alias("a"), F.col("group_id").alias("b")).distinct()
            .union(members.where("class_id <> group_id").select("group_id", "class_id")))
    links = _linked(docs, store(near), words, percent)
    known = components(links)

    # What is left are pairs that share an element but are not yet connected.
    placed = (shared.select("element", "place", "group_id").join(members, "group_id")
              .join(known.withColumnRenamed("node", "class_id"), "class_id", "left")
              .select("element", "place", "class_id", "n_shingles", F.coalesce("component", "class_id").alias("part")))
    placed = store(placed)
    mixed = placed.groupBy("element").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    placed = placed.join(mixed.select("element"), "element")
    other = placed.select("element", F.col("class_id").alias("b"), F.col("n_shingles").alias("m"),
                          F.col("place").alias("there"), F.col("part").alias("other"))
    apart = (placed.withColumnRenamed("class_id", "a").join(other, "element")
             .where((F.col("part") < F.col("other")) & _can_link(F.col("n_shingles"), F.col("place"), F.col("m"),
                                                                 F.col("there"), percent))
             .select("a", "b").distinct())
    links = links.union(_linked(docs, store(apart), words, percent))

    whole = components(links).withColumnRenamed("node", "class_id")
    parts = (classes.join(whole, "class_id", "left")
             .select("digest", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
    return (found.select("doc_id", "n_shingles", "digest").join(parts, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the
    smallest ``doc_id``. Rows without ``doc_id`` stay."""
    first = near_copies(docs, words, percent).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies in ``documents``: 4-word shingles, 85 per cent."""
    return near_copies(table(spark, root, "documents"), words=4, percent=85)
