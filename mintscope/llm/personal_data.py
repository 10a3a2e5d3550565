"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict formats give the certain finds. Loose patterns propose further spans, which
may overlap; boosted trees score each by its form and its surroundings, and those
above the threshold of their kind are added. The trees learn from a bounded sample
of texts in which the certain finds are written the way people also write them
(``name (at) host``, ``10, 0, 0, 1``), which no strict format covers. Each threshold
is set on documents held out from the fit.
"""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.boosting import Trees, boost
from mintscope.llm.gathering import map_batches, table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCS = 2000
SAMPLE_SPANS = 50_000
PRECISION = 0.99

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+"),
    "ip": re.compile(r"\b[0-9]{1,3}(?:[.,] ?[0-9]{1,3}){3}\b"),
    "card": re.compile(r"\b[0-9]{4}(?:[ .-]?[0-9]{3,6}){2,4}\b"),
    "phone": re.compile(r"\+?\(?[0-9]{1,5}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){2,5}"),
}
_HINTS = re.compile(r"mail|phone|tel|call|fax|mobil|contact|card|visa|konto|addr|ip\b", re.I)


def _luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _octet(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def certain(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end (code points) of everything in a strict format, by
    kind and start. Spans of one kind do not overlap."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            out.append((0, start, done))
        at = text.find("@", max(done, at + 1))
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_octet, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return out


def proposed(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of everything that might be personal data."""
    return [(k, *m.span()) for k, kind in enumerate(KINDS) for m in _LOOSE[kind].finditer(text)]


def loosened(text: str, known: list[tuple[int, int, int]], seed: int) -> tuple[str, list[tuple[int, int, int]]]:
    """``text`` with the certain finds ``known`` written in looser forms, and where
    these stand. ``seed`` chooses the forms."""
    draw, parts, spans, at, length = random.Random(seed), [], [], 0, 0
    for kind, start, end in sorted(known, key=lambda k: k[1:]):
        if start < at:  # within the one before
            continue
        span = text[start:end]
        if KINDS[kind] == "email":
            name, _, host = span.partition("@")
            dot = draw.choice([".", "(dot)", " [dot] "])
            new = name + draw.choice([" @ ", "(at)", " (at) ", " [at] "]) + host.replace(".", dot)
        elif KINDS[kind] == "ip":
            new = span.replace(".", draw.choice([",", ", ", ". "]))
        elif KINDS[kind] == "card":
            new = re.sub("(....)(?=.)", r"\1.", _digits(span))
        else:
            new = re.sub("[^0-9]+", draw.choice([" ", "/", "-", " - "]), span.lstrip("+"))
        parts += [text[at:start], new]
        length += start - at
        spans.append((kind, length, length + len(new)))
        length, at = length + len(new), end
    return "".join([*parts, text[at:]]), spans


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Form and surroundings of a proposed span."""
    span, before, after = text[start:end], text[max(start - 30, 0):start], text[end:end + 30]
    digits = _digits(span)
    groups = re.findall("[0-9]+", span)
    return [kind, len(span), len(digits), len(groups), max(map(len, groups), default=0), span.count("."),
            span.startswith("+"), "(" in span, "@" in span, bool(digits) and _luhn(digits),
            all(map(_octet, groups)), len(_digits(before)), len(_digits(after)),
            before[-1:].isalnum(), after[:1].isalnum(), _HINTS.search(before) is not None]


@dataclass(frozen=True)
class SpanModel:
    """Trees and the least score for each kind; above 1 for a kind to which
    nothing can be added reliably."""

    trees: Trees | None
    least: tuple[float, ...]

    def added(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Proposed spans that are selected: the best scored first, none that
        overlaps another or a certain one."""
        if self.trees is None:
            return []
        taken = bytearray(len(text))
        for _, start, end in known:
            taken[start:end] = b"\1" * (end - start)
        free = [p for p in proposed(text) if taken.find(1, *p[1:]) < 0]
        if not free:
            return []
        out = []
        for score, (kind, start, end) in sorted(zip(self.trees.score(np.array([features(text, *p) for p in free], float)),
                                                    free), key=lambda x: (-x[0], x[1])):
            if score >= self.least[kind] and taken.find(1, start, end) < 0:
                out.append((kind, start, end))
                taken[start:end] = b"\1" * (end - start)
        return out


def fit(docs: DataFrame) -> SpanModel:
    """Learn from the ``SAMPLE_DOCS`` documents whose ids have the smallest
    hashes, and from ``SAMPLE_SPANS`` of their proposed spans at most, also those
    with the smallest hashes. The certain finds are ``loosened`` first; a span that
    overlaps one is a positive example."""
    def examples(batches):
        for batch in batches:
            rows, wanted, part = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seed = hashlib.md5(str(key).encode()).digest()
                text, known = loosened(text or "", certain(text or ""), seed[1])
                for kind, start, end in proposed(text):
                    rows.append([float(x) for x in features(text, kind, start, end)])
                    wanted.append(any(k == kind and s < end and e > start for k, s, e in known))
                    part.append(seed[0] % 2)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(wanted, pa.bool_()),
                                              pa.array(part, pa.int32())], ["row", "wanted", "part"])

    drawn = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    sample = docs.join(F.broadcast(drawn.distinct()), "doc_id").select("doc_id", "text")
    found = map_batches(sample, examples, "row array<double>, wanted boolean, part int").orderBy(
        F.xxhash64("row", "part"), "wanted").limit(SAMPLE_SPANS).collect()
    rows = np.array([r["row"] for r in found], dtype=float)
    wanted, held = np.array([r["wanted"] for r in found], float), np.array([r["part"] == 1 for r in found], bool)
    if len(found) == 0 or len(set(wanted[~held])) < 2:
        return SpanModel(None, (2.0,) * len(KINDS))
    trees, least = boost(rows[~held], wanted[~held]), []
    for kind in range(len(KINDS)):
        mine = held & (rows[:, 0] == kind)
        score, right = trees.score(rows[mine]), wanted[mine]
        order = np.argsort(-score, kind="stable")
        precise = np.flatnonzero(np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1))
        least.append(float(max(score[order[precise[-1]]], 0.5)) if len(precise) else 2.0)
    return SpanModel(trees, tuple(least))


def find(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Personal data in the ``text`` of every row of ``docs``.

    Returns ``doc_id``, the number of certain finds of each kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (SHA-256 of these, written
    ``kind:start:end`` and joined by commas) and ``spans``, which also holds what
    the model adds. Places count code points. A null text counts as empty.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def written(spans):
        return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                known = certain(text := text or "")
                counts = np.bincount([k for k, _, _ in known], minlength=len(KINDS)).tolist()
                rows.append((*counts, hashlib.sha256(written(known).encode()).hexdigest(),
                             written(sorted(known + held.value.added(text, known)))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], pa.int64() if k < 4 else pa.string())
                                    for k in range(6))],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                       "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                       "spans string")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return find(docs, fit(docs))
