"""Removal of passages that occur earlier in a collection of documents.

A passage is any run of at least ``least`` words, wherever it begins or ends, and
a word goes if it is part of a run of ``least`` words that occurs earlier. That is
what extending every match word by word in both directions would find.

Few runs have to be compared. The smallest hash among the shorter word sequences
within a run is its fingerprint, so equal runs have equal fingerprints, and only
runs with a fingerprint that occurs more than once can be repeated. Neighbouring
runs mostly share their fingerprint and form a stretch. The places of stretches
are joined by their words first. Only where different stretches share a fingerprint,
the texts are read again and the stretches compared run by run, equal ones once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.gathering import key_filter, map_batches, may_hold, store, table
from mintscope.llm.words import Words, as_bytes, chunks, run_hashes, split_words

LEAST_WORDS = 40


def _stretches(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of runs of ``least`` words that begin at neighbouring words and
    share their fingerprint: each one's text, the places of its first run and
    after its last, and the fingerprint.

    A stretch has no more runs than one word sequence can be part of, so runs
    that do not overlap are never in the same one.
    """
    size = max(1, least * 2 // 5)
    width = least - size + 1
    count = len(words.hashes) - least + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    place = np.arange(count + width - 1)
    lowest, held = run_hashes(words.hashes, place, place + size), 1
    while held < width:
        step = min(held, width - held)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        held += step
    place = place[:count]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:count]
    new = np.ones(count, dtype=bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % width == 0
    low = np.flatnonzero(new)
    text = text[low]
    high = np.minimum(np.append(low[1:], count), words.first[text + 1] - least + 1)
    whole = high > low
    return text[whole], low[whole], high[whole], lowest[low[whole]]


def _fingerprints(least: int):
    """Fingerprints of all stretches and how many have each."""
    def select(batches):
        for batch in batches:
            texts = as_bytes(batch.column(0))
            for low, high in chunks(texts):
                found, times = np.unique(_stretches(split_words(texts[low:high]), least)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["fingerprint", "n"])
    return select


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Passages whose words occur earlier: in a document with a smaller
    ``doc_id``, or further up in the same one without overlap.

    Returns ``doc_id``, ``start`` and ``end`` (numbers of words, from 0, end
    exclusive) and ``source``, the document with the first occurrence. Long
    passages come in several overlapping parts. White space and the case of A-Z
    make no difference. Null and short texts have no passages; rows without
    ``doc_id`` are neither searched nor a source.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    selected = map_batches(docs.select("text"), _fingerprints(least), "fingerprint long, n long")
    repeated = selected.groupBy("fingerprint").agg(F.sum("n").alias("n")).where("n > 1")
    repeated = docs.sparkSession.sparkContext.broadcast(key_filter(repeated, "fingerprint"))

    def held(batches):
        """Stretches whose fingerprint may be repeated, chunk by chunk."""
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), as_bytes(batch.column(1))
            for first, last in chunks(texts):
                words = split_words(texts[first:last])
                text, low, high, fingerprint = _stretches(words, least)
                keep = may_hold(repeated.value, fingerprint.view(np.int64))
                text, low, high = text[keep], low[keep], high[keep]
                content = run_hashes(words.hashes, low, high + least - 1).view(np.int64)
                yield words, ids[first:last][text], low - words.first[text], low, high, fingerprint[keep], content

    def places(batches):
        for _, doc, place, low, high, fingerprint, content in held(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(place), pa.array(fingerprint.view(np.int64)), pa.array(content),
                 pa.array(high - low)], ["doc_id", "place", "fingerprint", "content", "runs"])

    stretches = store(map_batches(docs, places, "doc_id long, place long, fingerprint long, content long, runs long"))
    contents = store(stretches.groupBy("content").agg(
        F.min(F.struct("doc_id", "place")).alias("own"), F.count("*").alias("n"),
        F.first("fingerprint").alias("fingerprint"), F.first("runs").alias("runs")))
    # Runs can only occur in other stretches with the same fingerprint.
    varied = contents.groupBy("fingerprint").count().where("count > 1")
    same = (contents.where("n > 1").select("content", "own", "fingerprint", (F.col("runs") - 1).alias("high"))
            .join(varied, "fingerprint", "left_anti")
            .select("content", F.col("own.doc_id").alias("source"), F.col("own.place").alias("source_place"),
                    F.lit(0).alias("low"), "high"))
    compared = store(contents.join(varied, "fingerprint", "left_semi").select("content", F.col("own.doc_id").alias("doc_id")))
    wanted = docs.sparkSession.sparkContext.broadcast(
        (key_filter(compared, "content"), key_filter(compared, "doc_id")))

    def single(batches):
        """Runs of the stretches to compare, from the documents that have them
        first. Further copies may slip through; they change nothing."""
        for words, doc, place, low, high, _, content in held(batches):
            keep = may_hold(wanted.value[0], content) & may_hold(wanted.value[1], doc)
            doc, place, low, high, content = doc[keep], place[keep], low[keep], high[keep], content[keep]
            begin = np.append(0, np.cumsum(high - low))
            run = np.arange(begin[-1]) + np.repeat(low - begin[:-1], high - low)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(place), pa.array(content), pa.ListArray.from_arrays(
                    pa.array(begin, pa.int32()), pa.array(run_hashes(words.hashes, run, run + least).view(np.int64)))],
                ["doc_id", "place", "content", "runs"])

    runs = (store(map_batches(docs, single, "doc_id long, place long, content long, runs array<long>"))
            .select("content", "doc_id", "place", F.posexplode("runs").alias("i", "run")))
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", (F.col("place") + F.col("i")).alias("place"))).alias("at"))
    # Runs of a stretch that continue each other in the source too are one match.
    matches = (runs.select("content", "i", "run").join(first, "run")
               .groupBy("content", F.col("at.doc_id").alias("source"), (F.col("at.place") - F.col("i")).alias("source_place"))
               .agg(F.min("i").alias("low"), F.max("i").alias("high")).unionByName(same))
    return (stretches.select("doc_id", "place", "content").join(matches, "content")
            .where((F.col("source") < F.col("doc_id"))
                   | (F.col("source") == F.col("doc_id")) & (F.col("source_place") + least <= F.col("place")))
            .select("doc_id", (F.col("place") + F.col("low")).alias("start"),
                    (F.col("place") + F.col("high") + least).alias("end"), "source"))


def _free(name: str, docs: DataFrame) -> str:
    """``name`` with as many underscores before it as no column of ``docs`` has."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def remove_repeats(docs: DataFrame, least: int = LEAST_WORDS, name: str = "repeats_of") -> DataFrame:
    """``docs`` without the passages of at least ``least`` words that occur
    earlier, and with ``repeats_of`` (or ``name``), the documents that hold them
    first.

    What remains of a text keeps its form. The first occurrence always stays,
    as do rows without ``doc_id`` and texts without repeats, which have an empty
    ``repeats_of``. A text that only repeats others becomes empty. ``n_chars``,
    if there is one, is brought up to date for changed texts.
    """
    doc, spans_ = _free("_doc", docs), _free("_cut", docs)
    spans = repeated_passages(docs, least).groupBy(F.col("doc_id").alias(doc)).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias(spans_),
        F.sort_array(F.collect_set("source")).alias(name))
    joined = docs.drop(name).join(spans, F.col("doc_id") == F.col(doc), "left").drop(doc)
    place, cuts = joined.columns.index("text"), joined.columns.index(spans_)

    def cut(batches):
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for i in np.flatnonzero(batch.column(cuts).is_valid().to_numpy(zero_copy_only=False)):
                raw, kept, at = texts[i].encode(), [], 0
                words = split_words([raw])
                for span in batch.column(cuts)[int(i)].as_py():
                    start, end = words.start[span["start"]], words.end[span["end"] - 1]
                    if start > at:
                        kept.append(raw[at:start])
                    at = max(at, end)
                texts[i] = b"".join([*kept, raw[at:]]).decode().strip()
            columns = list(batch.columns)
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    changed = F.col(spans_).isNotNull()
    done = map_batches(joined, cut, joined.schema)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType))
                               .otherwise(F.col("n_chars")))
    return done.drop(spans_).withColumn(name, F.coalesce(name, F.array().cast("array<long>")))


def drop_repeats(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages removed and without the documents of
    which nothing is left."""
    name = _free("repeats_of", docs)
    done = remove_repeats(docs, least, name)
    return done.where((F.size(name) == 0) | (F.col("text") != "")).select(*docs.columns)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
