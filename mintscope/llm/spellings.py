"""Spelling variants of the words of a corpus, found with an index of all words.

Words one edit apart agree in their first or in their last half. Words that do
meet in one task, which joins them with delimiters, sorts all suffixes and
keeps the FM-index: the order of suffixes and the sign before each. A search
matches the shared half exactly, sign by sign from the end, as an interval of
suffix ranks, and then extends it over the other half with one error. To search
from the front, words are indexed backwards as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.llm.gathering import map_batches, store

LETTERS = "[a-zÀ-ÿ]"
CHUNK_WORDS = 40_000
CROWDED = 40_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIRS = pa.schema([("word", pa.string()), ("other", pa.string()), ("n", pa.int64())])


class SuffixRanks:
    """FM-index of sorted, distinct byte strings without zeros.

    The strings stand between zeros. Rows are all suffixes in order, equal ones
    by place. As the strings are sorted, row ``j`` is the zero before string ``j``.
    """

    def __init__(self, texts: list[bytes]):
        self.signs = np.frombuffer(b"\0" + b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64)
        self.size = len(self.signs)
        ends = np.flatnonzero(self.signs == 0)
        self.start = ends[:-1] + 1
        self.length = np.diff(ends) - 1
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(self.size)
        rank, known = self.signs, 1
        while known < left.max():
            # Suffixes are ranked by their first ``known`` signs; two such ranks
            # side by side rank twice as many. Nothing counts beyond a zero.
            after = np.where(left > known, rank[np.minimum(np.arange(self.size) + known, self.size - 1)], 0)
            rank = np.unique(rank * (self.size + 1) + after, return_inverse=True)[1]
            known *= 2
        order = np.argsort(rank, kind="stable")
        self.before = self.signs[order - 1]
        row = np.arange(self.size)
        row[0] = self.size  # nothing stands before the first zero
        self.steps = np.sort(self.before * (self.size + 1) + row)
        self.alphabet = np.unique(self.signs)[1:]

    def extend(self, low: np.ndarray, high: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with ``sign`` and go on like those in
        the intervals from ``low`` to ``high`` (exclusive)."""
        base = sign * (self.size + 1)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def signs_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with every sign that may stand before it."""
        width = high - low
        narrow, wide = np.flatnonzero(width <= len(self.alphabet)), np.flatnonzero(width > len(self.alphabet))
        owner = np.repeat(narrow, width[narrow])
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow])
        seen = np.unique(owner * 256 + self.before[low[owner] + offset])
        return (np.concatenate([seen >> 8, np.repeat(wide, len(self.alphabet))]),
                np.concatenate([seen & 255, np.tile(self.alphabet, len(wide))]))


def one_edit_apart(ranks: SuffixRanks, text: np.ndarray, exact: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For the strings numbered ``text``, all strings of ``ranks`` that end in
    the same ``exact`` signs and have one sign replaced or one more before them.

    Yields arrays: string, string found, and whether that one is longer.
    """
    start, rest = ranks.start[text], ranks.length[text] - exact
    low, high = np.zeros(len(text), dtype=np.int64), np.full(len(text), len(ranks.start) + 1)
    for done in range(exact.max(initial=0)):
        now = np.flatnonzero(exact > done)
        low[now], high[now] = ranks.extend(low[now], high[now],
                                           ranks.signs[start[now] + ranks.length[text[now]] - 1 - done])
    query = np.arange(len(text))
    while len(query := query[high[query] - low[query] > 1]):  # an interval of one row holds the string itself
        owner, sign = ranks.signs_before(low[query], high[query])
        owner = query[owner]
        following = np.where(rest[owner] > 0, ranks.signs[start[owner] + rest[owner] - 1], 0)
        owner, sign = owner[(sign != following) & (sign > 0)], sign[(sign != following) & (sign > 0)]
        lows, highs = ranks.extend(low[owner], high[owner], sign)
        for longer in (True, False):
            # The wrong sign is one too many, or stands in place of the next.
            live = np.flatnonzero((lows < highs) & (longer | (rest[owner] > 0)))
            who, left, a, b = owner[live], rest[owner[live]] - (not longer), lows[live], highs[live]
            while len(who):
                a, b = ranks.extend(a, b, np.where(left > 0, ranks.signs[start[who] + left - 1], 0))
                whole = (a < b) & (left == 0)
                yield text[who[whole]], a[whole], np.full(whole.sum(), longer)
                live = (a < b) & (left > 0)
                who, left, a, b = who[live], left[live] - 1, a[live], b[live]
        query = query[rest[query] > 0]
        low[query], high[query] = ranks.extend(low[query], high[query], ranks.signs[start[query] + rest[query] - 1])
        rest[query] -= 1


def _search(rows: list[tuple]) -> pa.RecordBatch:
    """Near words among ``rows`` of (group, text, n, exact, searched)."""
    counts = {text: n for _, text, n, _, _ in rows}
    texts = sorted(counts)
    number = {text: i for i, text in enumerate(texts)}
    ranks = SuffixRanks(texts)
    asked = sorted({(number[text], exact) for _, text, _, exact, searched in rows if searched})
    text, exact = np.array(asked, dtype=np.int64).reshape(-1, 2).T
    word, other = [], []
    for a, b, longer in one_edit_apart(ranks, text, exact):
        word += [a, b[longer]]
        other += [b, a[longer]]
    word, other = (np.concatenate(x) if x else np.array([], dtype=np.int64) for x in (word, other))
    plain = pa.array([(t[:-1] if t[-1:] == b">" else t[-2::-1]).decode("latin-1") for t in texts], type=pa.string())
    n = np.array([counts[t] for t in texts], dtype=np.int64)
    return pa.RecordBatch.from_arrays([plain.take(pa.array(word)), plain.take(pa.array(other)), pa.array(n[other])],
                                      schema=_PAIRS)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search whole groups, as many together as make ``CHUNK_WORDS`` rows."""
    held: list[tuple] = []
    for batch in batches:
        group, text, n, exact, searched = (column.to_pylist() for column in batch.columns)
        for row in zip(group, (t.encode("latin-1") for t in text), n, exact, searched):
            if len(held) >= CHUNK_WORDS and held[-1][0] != row[0]:
                yield _search(held)
                held = []
            held.append(row)
    if held:
        yield _search(held)


def _halves(words: DataFrame, min_length: int) -> DataFrame:
    """Every word under each half that it may share with a near word.

    Of two near words the shorter one (or both) has ``size`` letters. They share
    the first ``size // 2`` letters or the last ``size - size // 2``. ``text``
    has the shared half at its end: a word followed by ``>``, or ``<`` reversed.
    """
    size, length = F.col("size"), F.length("word")
    cut = F.floor(size / 2).cast("int")
    rows = (words.withColumn("size", F.explode(F.when(length > min_length, F.array(length, length - 1))
                                               .otherwise(F.array(length))))
            .withColumn("front", F.explode(F.array(F.lit(True), F.lit(False)))))
    exact = F.when(F.col("front"), cut).otherwise(size - cut)
    rows = rows.select(
        "n", "size", (size == length).alias("searched"), exact.alias("half"),
        F.when(F.col("front"), F.reverse(F.concat(F.lit("<"), "word"))).otherwise(F.concat("word", F.lit(">"))).alias("text"))
    return rows.withColumn("group", F.xxhash64("size", F.substr("text", F.length("text") - F.col("half"))))


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """All pairs ``word``, ``other`` (with its ``n``) of the distinct words in
    ``words`` that differ by one inserted, deleted or replaced letter.

    A half that very many words share would fill one task. Such words are dealt
    once more, by the halves of their other half.
    """
    rows = store(_halves(words, min_length))
    crowded = (rows.groupBy("group").count().where(F.col("count") > CROWDED).select("group", F.lit(True).alias("crowded")))
    rest = F.col("size") - F.col("half")  # letters before the shared half, of the shorter word
    cut = F.floor(rest / 2).cast("int")
    before = F.length("text") - F.col("half") - 1
    finer = F.array(F.xxhash64("group", F.lit(0), F.substr("text", F.lit(1), cut)),
                    F.xxhash64("group", F.lit(1), F.substr("text", before - (rest - cut) + 1, rest - cut)))
    dealt = (rows.join(F.broadcast(store(crowded)), "group", "left")  # at most one row for every CROWDED rows
             .withColumn("group", F.explode(F.when(F.col("crowded"), finer).otherwise(F.array("group"))))
             .select("group", "text", "n", (F.col("half") + 1).alias("exact"), "searched")
             .repartition("group").sortWithinPartitions("group"))
    pairs = map_batches(dealt, _near, "word string, other string, n long")
    return pairs.repartition("word").dropDuplicates(["word", "other"])


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of the runs of letters (A-Z count as a-z) in ``text``
    that have at least ``min_length`` letters and occur ``min_count`` times."""
    lowered = F.translate("text", _CAPITALS, _CAPITALS.lower())
    runs = F.regexp_extract_all(lowered, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def spelling_forms(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual spelling of every word in the ``text`` of ``docs``.

    Words are runs of a-z and letters from À to ÿ, with A-Z lower-cased, of at
    least ``min_length`` letters and ``min_count`` occurrences (``n``). Words are
    near if one letter is inserted, deleted or replaced. ``form`` is the most
    frequent near word (of equal ones the first in code-point order) if it occurs
    at least ``ratio`` times as often, else null, and ``form_n`` its count.
    ``root`` is where following forms ends; ``n_near`` counts the near words.

    Null and empty texts have no words. Repeated rows count each time. Other
    columns are ignored.
    """
    if ratio < 2 or min_length < 4:
        raise ValueError("ratio must be 2 and min_length 4 at least")
    words = store(count_words(docs, min_length, min_count))
    best = near_words(words, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "other")).alias("best"))
    found = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.other").alias("form"),
                                                                   (-F.col("best.less")).alias("form_n"))).alias("f")))

    # Each turn doubles the steps a root is ahead. Counts grow with every step, so
    # there is an end.
    forms = store(found.where("f is not null").select("word", F.col("f.form").alias("root")))
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = store(forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")))
        if forms.where("moved").isEmpty():
            break
        forms = forms.drop("moved")
    return (found.join(forms.select("word", "root"), "word", "left")
            .select("word", F.col("f.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
                    F.col("f.form_n").alias("form_n")))
