"""Byte-level BPE encoding and decoding with a public vocabulary file.

The words of a batch are encoded together. An index maps each mergeable pair of
symbols to all its positions in all words; the pairs present are merged in
ascending rank, all positions at once, and each merge updates the lists of the
pairs it creates. The work grows with the number of different pairs rather than
with the number of words.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.gathering import map_batches, table
from mintscope.llm.words import run_hashes

HELD_PIECES = 200_000
CHUNK_CHARS = 1 << 20
RUNS_TOGETHER = 8  # runs whose new pieces are encoded together
_tables: list[tuple[np.ndarray, np.ndarray]] = []


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable Latin-1
    characters stand for themselves, the others follow from code point 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Merges, token bytes and special tokens of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = _byte_letters()
        ids = data["model"]["vocab"]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for text, key in ids.items():
            self.tokens[key] = bytes(letters[c] for c in text)
        for text, key in special.items():
            self.tokens[key] = text.encode()
        self.special = special
        self.find_special = re.compile("|".join(
            re.escape(s) for s in sorted(special, key=len, reverse=True))) if special else None
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        self.same = np.array([a == b for a, b in pairs])
        self.pairs = keys
        order = np.argsort(keys)
        # Small integers sort faster; the largest value stands for no merge.
        self.none = (1 << 16 if len(pairs) < 1 << 16 else 1 << 32) - 1
        self.keys, self.ranks = keys[order], order.astype(np.min_scalar_type(self.none))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``none`` where the pair is never merged."""
        keys = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], self.ranks.dtype.type(self.none))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and where each word's begin."""
        size = np.array([len(w) for w in words], dtype=np.int64)
        start = np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum(size, out=start[1:])
        n = int(start[-1])
        symbol = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        symbol = np.append(symbol, -1).astype(np.int32)
        after = np.arange(1, n + 2, dtype=np.int32)  # n, an end mark, follows the last symbol of a word
        before = np.arange(-1, n, dtype=np.int32)
        after[start[1:] - 1] = n
        before[start[:-1]] = n
        before[n] = after[n] = n

        index: dict[int, list[np.ndarray]] = {}
        ready: list[int] = []

        def add(positions: np.ndarray) -> None:
            """Enter the pairs that begin at ``positions`` into the index."""
            positions = positions[after[positions] != n]
            ranks = self.rank(symbol[positions], symbol[after[positions]])
            positions, ranks = positions[ranks != self.none], ranks[ranks != self.none]
            if len(ranks) == 0:
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(ranks)]
            for rank, low, high in zip(ranks[[0, *cuts]].tolist(), bounds, bounds[1:]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(ready, rank)
                index[rank].append(positions[low:high])

        add(np.arange(n, dtype=np.int32))
        while ready:
            rank = heapq.heappop(ready)
            left = np.sort(np.concatenate(index.pop(rank)))
            left = left[np.append(left[1:] != left[:-1], True)]
            key = int(self.pairs[rank])
            right = after[left]
            valid = (symbol[left] == key >> 32) & (symbol[right] == key & 0xFFFFFFFF)
            left, right = left[valid], right[valid]
            if self.same[rank] and len(left) > 1:
                # In a run of one symbol, pairs overlap: take every other one.
                new = np.r_[True, right[:-1] != left[1:]]
                begin = np.maximum.accumulate(np.where(new, np.arange(len(left)), 0))
                odd = (np.arange(len(left)) - begin) % 2 == 0
                left, right = left[odd], right[odd]
            if len(left) == 0:
                continue
            symbol[left] = self.merged[rank]
            symbol[right] = -1
            follow = after[right]
            after[left] = follow
            before[follow] = left
            before[n] = n
            previous = before[left]
            add(np.concatenate([previous[previous != n], left]))

        alive = np.flatnonzero(symbol[:n] >= 0)
        return symbol[alive], np.searchsorted(alive, start)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file, read once per process."""
    return Vocabulary(path)


def _piece_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its kind (0 white space, 1 letter, 2 number, 3
    other) and a random 64-bit value."""
    if not _tables:
        kind = np.full(0x110000, 3, dtype=np.uint8)
        for code in range(0x110000):
            kind[code] = {"L": 1, "N": 2}.get(unicodedata.category(chr(code))[0], 3)
        kind[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 0
        values = np.random.default_rng(20240302).integers(1, 1 << 63, 0x110000, dtype=np.uint64)
        _tables.append((kind, values))
    return _tables[0]


def _piece_starts(codes: np.ndarray, wall: np.ndarray) -> np.ndarray:
    """Where the pieces begin that are encoded each for itself.

    A piece is a run of letters, of numbers, of other signs or of white space.
    A blank before one of the first three belongs to it, and an apostrophe to
    the s, t, re, ve, m, ll or d after it. ``wall`` marks the first character of
    every text; nothing is joined across it.
    """
    kind, _ = _piece_tables()
    kind = kind[codes]
    cut = np.append(wall, [True] * 4)
    edge = cut.copy()
    cut[1:len(codes)] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == 0) & (kind[1:] != 0) & ~wall[1:])
    cut[last] = True
    cut[last[codes[last] == 32] + 1] = False
    quote = np.flatnonzero(codes == ord("'"))
    quote = quote[cut[quote] & ~edge[quote + 1]]
    follow = np.append(codes, [0] * 4)
    first, second = follow[quote + 1], np.where(edge[quote + 2], 0, follow[quote + 2])
    one = quote[np.isin(first, [ord(c) for c in "stmd"])]
    two = quote[np.isin(first << 8 | second, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])]
    cut[np.concatenate([one, two]) + 1] = False
    cut[one + 2] = cut[two + 3] = True
    return np.flatnonzero(cut[:len(codes)])


class Encoder:
    """Encodes texts, keeping the ids of pieces it has met. When it holds
    ``HELD_PIECES`` pieces it starts afresh, which bounds its memory."""

    def __init__(self, words: Vocabulary):
        self.vocabulary = words
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.first = np.zeros(1, dtype=np.int64)

    def _learn(self, keys: list[int], pieces: list[str]) -> None:
        ids, first = self.vocabulary.encode_words([p.encode() for p in pieces])
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys))))
        self.first = np.concatenate([self.first, first[1:] + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def _scan(self, texts: list[str], fresh: dict[int, str | int]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Different pieces of the texts by their hashes, the piece at each
        place, and where each text's begin. Enters those not met before into
        ``fresh``: their text, or the id of a special token."""
        _, values = _piece_tables()
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        offset = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(t) for t in texts], out=offset[1:])
        if len(codes) == 0:
            return [], np.zeros(0, dtype=np.int64), offset
        spans = [(int(offset[i]) + m.start(), int(offset[i]) + m.end(), self.vocabulary.special[m[0]])
                 for i, text in enumerate(texts) if any(s in text for s in self.vocabulary.special)
                 for m in self.vocabulary.find_special.finditer(text)]
        wall = np.zeros(len(codes) + 1, dtype=bool)
        wall[offset] = True
        for low, high, _ in spans:
            wall[[low, high]] = True
        start = _piece_starts(codes, wall[:-1])
        for low, high, _ in spans:
            start = start[(start <= low) | (start >= high)]
        end = np.append(start[1:], len(codes))
        keys, place, piece = np.unique(run_hashes(values[codes], start, end), return_index=True, return_inverse=True)
        keys, marks = keys.tolist(), {low: token for low, _, token in spans}
        for key, low, high in zip(keys, start[place].tolist(), end[place].tolist()):
            if key not in self.known and key not in fresh:
                fresh[key] = marks.get(low) if low in marks else joined[low:high]
        return keys, piece.astype(np.int32), np.searchsorted(start, offset)

    def encode(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Encode texts in runs of bounded length. For each run ``low`` to
        ``high`` of the texts it yields their ids end to end and where each
        text's begin. A special token in a text keeps its own id."""
        parts = list(_parts(texts))
        for k in range(0, len(parts), RUNS_TOGETHER):
            yield from self._encode(texts, parts[k:k + RUNS_TOGETHER])

    def _encode(self, texts: list[str], parts: list[tuple[int, int]]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        if len(self.known) > HELD_PIECES:
            self.clear()
        fresh: dict[int, str | int] = {}
        runs = [(low, high, *self._scan(texts[low:high], fresh)) for low, high in parts]
        self._learn([k for k, p in fresh.items() if isinstance(p, str)], [p for p in fresh.values() if isinstance(p, str)])
        for key, token in fresh.items():
            if not isinstance(token, str):
                self.known[key] = len(self.first) - 1
                self.ids = np.append(self.ids, np.int32(token))
                self.first = np.append(self.first, len(self.ids))
        for low, high, keys, piece, bounds in runs:
            row = np.fromiter(map(self.known.__getitem__, keys), dtype=np.int64, count=len(keys))
            size, first = (self.first[row + 1] - self.first[row])[piece], self.first[row][piece]
            ends = np.zeros(len(piece) + 1, dtype=np.int64)
            np.cumsum(size, out=ends[1:])
            place = np.repeat(first - ends[:-1], size)
            place += np.arange(len(place))
            yield low, high, self.ids[place], ends[bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 are replaced."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _ship(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _parts(texts: list[str]):
    """Runs of texts of bounded total length."""
    low, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held > CHUNK_CHARS:
            yield low, i + 1
            low, held = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


def encode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``docs`` with the token ids of ``text`` as ``ids`` (array of int).

    A null or empty text has no ids. A column already named ``ids`` is replaced.
    """
    name = _ship(docs.sparkSession, vocabulary_file)
    docs = docs.drop("ids")
    place = docs.columns.index("text")

    def run(batches):
        encoder = Encoder(vocabulary(SparkFiles.get(name)))
        for batch in batches:
            texts = [t or "" for t in batch.column(place).to_pylist()]
            for low, high, ids, first in encoder.encode(texts):
                part = batch.slice(low, high - low)
                ids = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])

    return map_batches(docs, run, docs.select("*", F.expr("cast(null as array<int>)").alias("ids")).schema)


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``encoded`` with the text of ``ids`` as ``decoded``; null ids give an
    empty text. A column already named ``decoded`` is replaced."""
    name = _ship(encoded.sparkSession, vocabulary_file)
    encoded = encoded.drop("decoded")
    place = encoded.columns.index("ids")

    def run(batches):
        encoder = Encoder(vocabulary(SparkFiles.get(name)))
        for batch in batches:
            ids = batch.column(place)
            texts = [encoder.decode(x.values.to_numpy()) if x.is_valid else "" for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return map_batches(encoded, run, encoded.select("*", F.lit(None).cast("string").alias("decoded")).schema)


def digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode and decode every text and return ``doc_id``, ``n_tokens`` and the
    SHA-256 of the ids (little-endian 32-bit) and of the decoded text."""
    def run(batches):
        for batch in batches:
            ids = [np.asarray(x.values, dtype="<u4").tobytes() for x in batch.column(1)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x.as_py().encode()).hexdigest() for x in batch.column(2)]})

    done = decode(encode(docs.select("doc_id", "text"), vocabulary_file).drop("text"), vocabulary_file)
    return map_batches(done.select(F.col("doc_id").cast("long").alias("doc_id"), "ids", "decoded"), run,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trips(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every text, and as ``exact``
    whether the ids decode to the text again."""
    name = _ship(docs.sparkSession, vocabulary_file)
    docs = docs.select("doc_id", "text")

    def run(batches):
        encoder = Encoder(vocabulary(SparkFiles.get(name)))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for low, high, ids, first in encoder.encode(texts):
                exact = [encoder.decode(ids[first[k]:first[k + 1]]) == texts[low + k] for k in range(high - low)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(np.diff(first), pa.int64()), pa.array(exact, pa.bool_())],
                    ["doc_id", "ids", "n_tokens", "exact"])

    return map_batches(docs, run, docs.select("doc_id", F.expr("cast(null as array<int>)").alias("ids"), F.expr(
        "cast(null as long)").alias("n_tokens"), F.expr("cast(null as boolean)").alias("exact")).schema)


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return digests(table(spark, root, "documents"), default_vocabulary())
