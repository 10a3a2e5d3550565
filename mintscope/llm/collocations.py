"""Frequent phrases of each language by dynamic itemset counting.

The documents are dealt into shards, which are scanned in turn, over and over.
Words are counted from the start. A longer phrase is counted from the scan
after both its subphrases (all but the last word, all but the first) have
reached the threshold, and until it has seen every shard once. So lengths are
counted side by side, and phrases that cannot be frequent mostly never.

Phrases are counted by their hashes. The documents are also dealt into groups,
and one group that holds the phrase is kept with its count. Only documents of
that group are asked for its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintscope.llm.gathering import key_filter, map_batches, may_hold, store, table
from mintscope.llm.words import as_bytes, chunks, mix, split_words

SHARDS = 2
UNKNOWN = "und"
HELD_KEYS = 1 << 20
GROUP_BITS = 8
NAMED_AT_ONCE = 1 << 22

_NAMES = ["key", "lang", "phrase", "n"]

_BREAKS = np.zeros(256, dtype=np.int8)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = 1
_GAPS = _BREAKS.copy()
_GAPS[[9, 32]] = 1
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_STEPS = np.random.default_rng(20240607).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=4096)
def _code(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big")


class Phrases:
    """Words and phrases of some texts. ``keys[k]`` has the hash of the ``k + 1``
    words from each word on, with their language; ``whole[k]`` tells whether they
    lie in one piece, which ends at a punctuation mark or line end."""

    def __init__(self, langs: list[str], texts: list[bytes], longest: int):
        self.words = words = split_words(texts, _GAPS)
        piece = np.cumsum(_BREAKS[np.frombuffer(words.data, dtype=np.uint8)], dtype=np.int32)[words.start]
        lang = np.array([_code(name) for name in langs], dtype=np.uint64)
        total = np.repeat(lang, np.diff(words.first))
        self.keys, self.whole = [], []
        for k in range(min(longest, len(words.hashes))):
            total = total[:len(words.hashes) - k] + words.hashes[k:] * _STEPS[k]
            self.keys.append(mix(total + np.uint64(k)).view(np.int64))
            self.whole.append(piece[:len(piece) - k] == piece[k:])

    def texts(self, place: np.ndarray, length: int) -> list[str]:
        """The phrases of ``length`` words from each ``place`` on."""
        data = self.words.data.translate(_LOWER)
        low, high = self.words.start[place].tolist(), self.words.end[place + length - 1].tolist()
        return [b" ".join(data[a:b].split()).decode() for a, b in zip(low, high)]


def _batches_of(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[list[str], np.ndarray, Phrases]]:
    """Languages, the group of every word, and the phrases of some documents at a time."""
    for batch in batches:
        langs, texts, groups = batch.column(0).to_pylist(), as_bytes(batch.column(1)), batch.column(2).to_numpy()
        for low, high in chunks(texts):
            found = Phrases(langs[low:high], texts[low:high], longest)
            yield langs[low:high], np.repeat(groups[low:high].astype(np.uint8), np.diff(found.words.first)), found


def _tag(length: int, began: int) -> int:
    return began << 6 | length


def _scan(step: int, shards: int, longest: int, reached):
    """Count one shard. ``reached.value[u][k]`` marks phrases of ``k + 1`` words
    that had reached the threshold before scan ``u``."""
    def active(found: Phrases, length: int, u: int) -> np.ndarray:
        held = may_hold(reached.value[u][length - 2], found.keys[length - 2])
        return held[:-1] & held[1:]

    def rows(found: Phrases) -> Iterator[tuple[int, np.ndarray]]:
        """Tag and places of the phrases to count."""
        if step < shards and found.keys:
            yield _tag(1, 0), np.arange(len(found.keys[0]))
        for length in range(2, len(found.keys) + 1):
            place = np.flatnonzero(found.whole[length - 1] & active(found, length, step))
            began = np.full(len(place), step)
            for u in range(step - 1, max(step - shards, -1), -1):
                began -= active(found, length, u)[place]
            if step >= shards:  # these were counted when this shard was last read
                fresh = ~active(found, length, step - shards)[place]
                place, began = place[fresh], began[fresh]
            for u in np.unique(began):
                yield _tag(length, int(u)), place[began == u]

    def packed(tag: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, groups = map(np.concatenate, zip(*held))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), dtype=bool), keys[1:] != keys[:-1]]))
        least = np.minimum.reduceat(groups[order], first) if len(first) else groups
        return pa.RecordBatch.from_pydict({
            "key": keys[first], "tag": np.full(len(first), tag, dtype=np.int32),
            "n": np.diff(first, append=len(keys)), "doc_group": least.astype(np.int16)})

    def count(batches):
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for _, groups, found in _batches_of(batches, longest):
            for tag, place in rows(found):
                length = tag & 63
                held.setdefault(tag, []).append((found.keys[length - 1][place], groups[place]))
                if sum(len(keys) for keys, _ in held[tag]) > HELD_KEYS:
                    yield packed(tag, held.pop(tag))
        for tag, rest in held.items():
            yield packed(tag, rest)
    return count


def _count(docs: DataFrame, longest: int, least: int, shards: int) -> DataFrame:
    """``key``, ``length`` and ``n`` of all phrases with ``n`` of at least ``least``,
    and the first ``doc_group`` of those whose documents hold it."""
    spark = docs.sparkSession
    length, began = F.col("tag").bitwiseAND(63), F.shiftright("tag", 6)
    none = np.zeros_like(key_filter(spark.range(0), "id"))
    reached, totals, step, idle = [[none] * (longest - 1)], None, 0, 0
    while idle < shards:
        if step >= shards and all(map(np.array_equal, reached[step], reached[step - shards])):
            idle += 1  # this shard has nothing new to count
            reached.append(reached[step])
        else:
            idle = 0
            shard = docs.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == step % shards)
            new = map_batches(shard, _scan(step, shards, longest, spark.sparkContext.broadcast(reached)),
                              "key long, tag int, n long, doc_group short")
            new = new if totals is None else totals.unionByName(new)
            # Phrases that have seen all shards and are rare are done with.
            totals = store(new.groupBy("key", "tag").agg(F.sum("n").alias("n"), F.min("doc_group").alias("doc_group"))
                           .where((F.col("n") >= least) | (began + shards - 1 > step)))
            reached.append([key_filter(totals.where((length == k) & (F.col("n") >= least)), "key")
                            for k in range(1, longest)])
        step += 1
    return totals.where(F.col("n") >= least).select("key", length.alias("length"), "n", "doc_group")


def _names(longest: int, wanted):
    """Language and text of the phrases that ``wanted`` may hold with the group of
    their document, and the number of words of each language (without key and text)."""
    def find(batches):
        seen = np.zeros(HELD_KEYS, dtype=np.int64)
        for langs, groups, found in _batches_of(batches, longest):
            number = np.diff(found.words.first)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(langs), pa.int64()), pa.array(langs, pa.string()),
                                              pa.nulls(len(langs), pa.string()), pa.array(number)], _NAMES)
            for length in range(1, len(found.keys) + 1):
                place = np.flatnonzero(found.whole[length - 1])
                key = found.keys[length - 1][place]
                pair = key ^ (groups[place].astype(np.int64) << 32)
                held = np.flatnonzero(may_hold(wanted.value[0], pair))
                held = held[may_hold(wanted.value[1], (pair[held].view(np.uint64) >> np.uint64(17)).view(np.int64))]
                key, first = np.unique(key[held], return_index=True)
                slot = key & (HELD_KEYS - 1)
                new = seen[slot] != key
                seen[slot[new]] = key[new]
                key, place = key[new], place[held[first[new]]]
                doc = np.searchsorted(found.words.first, place, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(langs, pa.string()).take(pa.array(doc)),
                     pa.array(found.texts(place, length), pa.string()), pa.nulls(len(key), pa.int64())], _NAMES)
    return find


def _named(docs: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """What ``_names`` finds for all ``counts``. Of very many phrases, those of some
    groups of documents are looked up at a time, so that the bit tables stay sparse."""
    context = docs.sparkSession.sparkContext
    turns = min(1 + counts.count() // NAMED_AT_ONCE, 1 << GROUP_BITS)
    pair = F.col("key").bitwiseXOR(F.shiftleft(F.col("doc_group").cast("long"), 32))
    found = []
    for turn in range(turns):
        now = F.col("doc_group") % turns == turn
        pairs = counts.where(now).select(pair.alias("pair"))
        wanted = context.broadcast((key_filter(pairs, "pair"),
                                    key_filter(pairs.select(F.shiftrightunsigned("pair", 17).alias("pair")), "pair")))
        found.append(store(map_batches(docs.where(now), _names(longest, wanted),
                                       "key long, lang string, phrase string, n long")))
    return reduce(DataFrame.unionByName, found)


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10,
                     shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``length`` and ``f`` of every phrase of up to ``longest``
    words (single words too) that occurs ``least`` times in its language, and
    ``lang`` and ``n``, the number of all its words.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``. A-Z count as
    a-z. Words end at spaces and tabs; phrases don't reach beyond any of
    ``.,;:!?`` or a line end. Occurrences may overlap; repeated rows count each
    time. ``phrase`` has one space between words.
    """
    docs = docs.where("text is not null").select(
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text",
        F.shiftrightunsigned(F.xxhash64("text"), 64 - GROUP_BITS).cast("short").alias("doc_group"))
    counts = store(_count(docs, longest, least, shards))
    names = _named(docs, counts, longest)
    named = names.where("key is not null").select("key", "lang", "phrase").dropDuplicates(["key"])
    return (store(counts.withColumnRenamed("n", "f").join(named, "key").select("lang", "phrase", "length", "f")),
            names.where("key is null").groupBy("lang").agg(F.sum("n").alias("n")).where("n > 0"))


def _cuts(phrases: DataFrame) -> DataFrame:
    """Every phrase under each number ``k`` of words that its first part may have."""
    words = F.split("phrase", " ")
    return (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " ")))


def _contained(phrases: DataFrame) -> DataFrame:
    """The shorter phrases within each phrase, with the count ``inside`` of the
    most frequent one that holds them."""
    words, size = F.split("phrase", " "), F.col("size")
    return (phrases.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - size + 1)))
            .groupBy("lang", F.array_join(F.slice(words, F.col("at"), size), " ").alias("phrase"))
            .agg(F.max("f").alias("inside")))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, ``least`` at
    least, is cut in two parts with ``l`` and ``r`` occurrences. Its ``score`` is
    a million times ``a * a / (l * r)``, rounded down, at the cut where that is
    lowest (of equal ones the first). Phrases are left out if a longer one that
    holds them occurs at least ``percent`` per cent as often. ``rank`` counts from
    1 by falling score, falling ``a`` and the phrase; ``n`` is the number of all
    words of the language. ``frequent_phrases`` tells what words and phrases are.
    """
    phrases, sizes = frequent_phrases(docs, longest, least)
    longer = phrases.where("length > 1")
    kept = (longer.join(_contained(longer), ["lang", "phrase"], "left")
            .where(F.col("inside").isNull() | (100 * F.col("inside") < percent * F.col("f"))).drop("inside"))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    exact = {c: f"cast({c} as decimal(18, 0))" for c in "flr"}
    score = F.expr(f"(1000000 * ({exact['f']} * {exact['f']})) div ({exact['l']} * {exact['r']})")
    scored = (_cuts(kept).join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .groupBy("lang", "phrase", "f").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "cut.score"))

    # The best of each part of a language first, so that none is ranked whole in one task.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    for group in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        scored = scored.where(F.col("rank") <= top)
    return (scored.join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 closest phrases of two and three words in each language of ``documents``."""
    return collocations(table(spark, root, "documents"))
