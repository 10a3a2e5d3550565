"""Language identification: multinomial naive Bayes over hashed character
n-grams, trained and applied by whole texts.

Training counts the n-grams of every labelled text into one table of fixed size
per language. The resulting matrix of log probabilities goes to every executor
and scores batches of texts by looking up the columns of their n-grams.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.gathering import map_batches, table

UNKNOWN = "und"
BUCKET_BITS = 16
ORDERS = (1, 2, 3)
MAX_LANGUAGES = 256
BLOCK_CHARS = 1 << 19
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_SPACE = 32
NONE = 1 << BUCKET_BITS

_letters: list[np.ndarray] = []


def _letter_tables() -> list[np.ndarray]:
    """For each code point its lower case, or a space if it is no letter or
    combining mark; and whether it is a letter."""
    if not _letters:
        folded, letter = np.full(0x110000, _SPACE, dtype=np.uint32), np.zeros(0x110000, dtype=bool)
        for code in range(0x110000):
            if (kind := unicodedata.category(char := chr(code))[0]) in "LM":
                lower = char.lower()
                folded[code] = ord(lower) if len(lower) == 1 else code
                letter[code] = kind == "L"
        _letters.extend([folded, letter])
    return _letters


def _blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in blocks of bounded size: their letters, with other characters
    as single spaces, where each text begins, and its index. A text longer than
    a block continues in the next one, which repeats its last characters so
    that no n-gram is lost."""
    step = BLOCK_CHARS - max(ORDERS)
    parts = [(i, text[max(low - max(ORDERS) + 1, 0):low + step]) for i, text in enumerate(texts) if text
             for low in range(0, len(text), step)]
    low, held = 0, 0
    for high, (_, part) in enumerate(parts, 1):
        held += len(part) + 1
        if held < BLOCK_CHARS and high < len(parts):
            continue
        joined = " ".join(part for _, part in parts[low:high])
        codes = _letter_tables()[0][np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)]
        start = np.cumsum([0, *(len(part) + 1 for _, part in parts[low:high - 1])])
        keep = codes != _SPACE
        keep[:-1] |= keep[1:]
        keep[start] = True
        yield codes[keep], np.cumsum(keep)[start] - 1, np.array([i for i, _ in parts[low:high]])
        low, held = high, 0


def _grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of the character n-grams that begin at each letter, where each
    text's begin, its index and its number of letters. N-grams that would run
    into the next text are in the bucket ``NONE``."""
    for codes, start, owner in _blocks(texts):
        letters = np.add.reduceat(_letter_tables()[1][codes], start, dtype=np.int64)
        sums = np.zeros(len(codes), dtype=np.uint32)
        for n in range(1, max(ORDERS) + 1):
            width = len(codes) - n + 1
            if width <= 0:
                break
            sums[:width] += codes[n - 1:] * _FACTORS[n - 1]
            if n not in ORDERS:
                continue
            bucket = ((sums ^ (sums >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)) >> np.uint32(32 - BUCKET_BITS)
            bucket = bucket.astype(np.int64)
            for back in range(1, n):
                bucket[np.maximum(np.append(start[1:], len(codes)) - back, 0)] = NONE
            yield bucket, start, owner, letters if n == 1 else 0 * letters


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their log probabilities: a row of ``weights`` for each, with
    a column per n-gram bucket and a last one of zeros. ``prior`` is the log share of the training texts."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Most probable language of each text and its probability; ``und``
        and 0 for a text without letters."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        score = np.tile(self.prior, (len(texts), 1))
        seen = np.zeros(len(texts), dtype=np.int64)
        for bucket, start, owner, letters in _grams(texts):
            for k, weights in enumerate(self.weights):
                np.add.at(score[:, k], owner, np.add.reduceat(weights.take(bucket), start))
            np.add.at(seen, owner, letters)
        score -= score.max(axis=1, keepdims=True)
        share = np.exp(score)
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        return [(self.languages[b], float(share[i, b])) if seen[i] else (UNKNOWN, 0.0) for i, b in enumerate(best)]


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` of all rows of ``labelled``.

    Rows with a null label are left out; a null text has no n-grams. The model
    holds 2**16 weights for each of at most 256 languages, so its size is
    bounded whatever the input; more labels than that raise an error.
    """
    def count(batches):
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            names = sorted(set(langs))
            place = np.array([names.index(x) for x in langs])
            total = np.zeros((len(names), NONE + 1), dtype=np.int64)
            for bucket, start, owner, _ in _grams(texts):
                size = np.diff(np.append(start, len(bucket)))
                total += np.bincount(np.repeat(place[owner] * (NONE + 1), size) + bucket,
                                     minlength=total.size).reshape(total.shape)
            total[:, NONE] = 0
            for k, name in enumerate(names):
                used = np.flatnonzero(total[k])
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([name] * (len(used) + 1), pa.string()),
                    "bucket": pa.array(np.r_[used, -1], pa.int32()),  # -1 counts texts
                    "n": pa.array(np.r_[total[k][used], (place == k).sum()], pa.int64())})

    rows = labelled.where("lang is not null").select("text", "lang")
    known = [r[0] for r in rows.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()]
    if len(known) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different languages in the labels")
    counts = (map_batches(rows, count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(known)
    texts = np.ones(len(languages))
    weights = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    row = counts["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    grams = (counts["bucket"] >= 0).to_numpy()
    weights[row[grams], counts["bucket"].to_numpy()[grams]] += counts["n"].to_numpy()[grams]
    texts[row[~grams]] += counts["n"].to_numpy()[~grams]
    weights = np.pad(np.log(weights / weights.sum(axis=1, keepdims=True)), ((0, 0), (0, 1)))
    return LanguageModel(languages, np.log(texts / texts.sum()), weights)


def identify(docs: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), or as ``names`` calls them,
    for every text.

    Only ``text`` is looked at. A text that is null, empty or without letters
    gets ``und`` and 0, as does every text if the model has learned no
    language. Columns that already have these names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(*names)
    place = docs.columns.index("text")

    def predict(batches):
        for batch in batches:
            found = held.value.predict(batch.column(place).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*batch.schema.names, *names])

    schema = docs.select("*", F.lit("").alias(names[0]), F.lit(0.0).alias(names[1])).schema
    for field in schema:
        field.nullable = True
    return map_batches(docs, predict, schema)


def keep_recognised(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the texts whose language cannot be told: those without
    letters, and those whose best language scores below ``least``. The model
    learns from the texts with a ``lang``."""
    found = identify(docs, train(docs), ("_language", "_probability"))
    return found.where((F.col("_language") != UNKNOWN) & (F.col("_probability") >= least)).select(*docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document. Documents whose id has a CRC-32
    with remainder 2 modulo 4 are held out of the training."""
    docs = table(spark, root, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    model = train(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
