"""Documents that quote benchmark items, also in pieces or in another order.

Runs of five words that a document shares with any item are its seeds. Only the
stretches they cover can hold a longer match, so these are all that moves on to
the comparison: greedy string tiling marks the longest common run of words that
is still free in both texts, then the next, and so on. The share of an item's
words that end up marked decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.gathering import key_filter, map_batches, may_hold, store, table
from mintscope.llm.words import as_bytes, chunks, run_hashes, shingles, split_words

SEED_WORDS = 5
LEAST_COVERAGE = 0.6
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _plain(texts: list[bytes]) -> list[bytes]:
    """The texts without ASCII punctuation."""
    return [t.translate(None, _MARKS) for t in texts]


def _common(item: np.ndarray, doc: np.ndarray, free_item, free_doc, length: int):
    """Starts of the unmarked runs of ``length`` words that both texts hold."""
    found = []
    for words, free in ((item, free_item), (doc, free_doc)):
        start = np.arange(len(words) - length + 1)
        taken = np.concatenate([[0], np.cumsum(~free)])
        start = start[taken[start + length] == taken[start]] if len(start) else start
        found.append((start, run_hashes(words, start, start + length)))
    (a, x), (b, y) = found
    both = np.intersect1d(x, y)
    return a[np.isin(x, both)], x[np.isin(x, both)], b[np.isin(y, both)], y[np.isin(y, both)]


def tile(item: np.ndarray, doc: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (start in ``item``, start in ``doc``, length) of greedy string
    tiling, longest first; ties go to the earliest in ``doc``. No word belongs to
    two tiles and none is shorter than ``least``."""
    free_item, free_doc = np.ones(len(item), dtype=bool), doc != 0
    tiles, most = [], min(len(item), len(doc))
    while most >= least:
        low, high = least - 1, most
        while low < high:  # the longest common run, by halving
            middle = (low + high + 1) // 2
            if len(_common(item, doc, free_item, free_doc, middle)[0]):
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        most = low
        a, x, b, y = _common(item, doc, free_item, free_doc, most)
        places: dict[int, list[int]] = {}
        for start, value in zip(a.tolist(), x.tolist()):
            places.setdefault(value, []).append(start)
        for there, value in zip(b.tolist(), y.tolist()):
            if not free_doc[there:there + most].all():
                continue
            here = next((s for s in places[value] if free_item[s:s + most].all()), None)
            if here is not None:
                free_item[here:here + most] = free_doc[there:there + most] = False
                tiles.append((here, there, most))
                if free_item.sum() < least:
                    return tiles
    return tiles


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item it quotes.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's
    words in tiles, at least ``least``) and ``n_tiles``. Case, punctuation and
    white space make no difference. Items of fewer than five words, null texts
    and rows without an id match nothing. Rows with the same id count as one
    text each; the highest coverage is returned.
    """
    def item_words(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            words = split_words(_plain(as_bytes(batch.column(1))))
            seeds, first = shingles(words, SEED_WORDS)
            rows = [(ids[i], words.hashes[words.first[i]:words.first[i + 1]].tobytes(),
                     seeds[first[i]:first[i + 1]].view(np.int64))
                    for i in range(len(ids)) if words.first[i + 1] - words.first[i] >= SEED_WORDS]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary(),
                                                                        pa.list_(pa.int64())))],
                ["item_id", "item", "seeds"])

    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = store(map_batches(items, item_words, "item_id long, item binary, seeds array<long>"))
    item_seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    known = docs.sparkSession.sparkContext.broadcast(key_filter(item_seeds, "seed"))

    def seeded(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), as_bytes(batch.column(1))
            rows = []
            for low, high in chunks(texts):
                words = split_words(_plain(texts[low:high]))
                runs, first = shingles(words, SEED_WORDS)
                hits = np.flatnonzero(may_hold(known.value, runs.view(np.int64)))
                owner = np.searchsorted(first, hits, side="right") - 1
                long = words.first[owner + 1] - words.first[owner] >= SEED_WORDS
                hits, owner = hits[long], owner[long]
                for d in np.unique(owner):
                    mine = hits[owner == d] if len(owner) < 64 else hits[slice(*np.searchsorted(owner, [d, d + 1]))]
                    at = mine - first[d] + words.first[d]
                    covered = np.unique((at[:, None] + np.arange(SEED_WORDS)).ravel())
                    gap = np.flatnonzero(np.diff(covered) > 1) + 1
                    rows.append((ids[low + d], np.insert(words.hashes[covered], gap, 0).tobytes(),
                                 np.unique(runs[mine]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary(),
                                                                        pa.list_(pa.int64())))],
                ["doc_id", "words", "seeds"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held = store(map_batches(texts, seeded, "doc_id long, words binary, seeds array<long>"))
    # A tile of n words holds n - 4 seeds, so seeds bound the coverage.
    sizes = items.select("item_id", (F.length("item") / 8).alias("size"))
    pairs = (held.select("doc_id", F.explode("seeds").alias("seed")).join(item_seeds, "seed")
             .groupBy("doc_id", "item_id").agg(F.count("*").alias("n")).join(sizes, "item_id")
             .where(SEED_WORDS * F.col("n") >= least * F.col("size")).select("doc_id", "item_id"))

    def compare(batches):
        for batch in batches:
            rows = []
            for key, name, words, item in zip(*(batch.column(k) for k in range(4))):
                item = np.frombuffer(item.as_buffer(), np.uint64)
                tiles = tile(item, np.frombuffer(words.as_buffer(), np.uint64))
                rows.append((key.as_py(), name.as_py(), sum(t[2] for t in tiles) / len(item), len(tiles)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64(),
                                                                        pa.int64()))],
                ["doc_id", "item_id", "coverage", "n_tiles"])

    both = (pairs.join(held.select("doc_id", "words"), "doc_id").join(items.select("item_id", "item"), "item_id")
            .select("doc_id", "item_id", "words", "item"))
    return (map_batches(both, compare, "doc_id long, item_id long, coverage double, n_tiles long")
            .where(F.col("coverage") >= least).groupBy("doc_id", "item_id")
            .agg(F.max("coverage").alias("coverage"), F.max("n_tiles").alias("n_tiles")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """``docs`` without those that quote a benchmark item."""
    found = contaminated(docs, benchmark, least).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that quote items of ``benchmark``, with each item's coverage."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))
