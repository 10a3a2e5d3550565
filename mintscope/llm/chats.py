"""Conversations as training text, with a round trip that proves every turn
can be read back.

A turn is written as ``<|im_start|>role``, a line end, its text and
``<|im_end|>`` with a line end. Each rendered turn is parsed again at once. If
the parser doesn't give back the very role and text that went in (because they
hold control strings, say), the conflicting strings are escaped with a
backslash, ``<\\|im_end|>``, which the parser removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from mintscope.llm.gathering import map_batches

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
PART_CHARS = 1 << 20

_CONTROL = re.compile(r"<\|im_(?:start|end)\|>")
_MARK = re.compile(r"<(\\*)\|(im_start|im_end|line)\|>")

_FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                        ("trained", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def escape(content: str) -> str:
    """Put one more backslash into everything the parser would take for a mark."""
    return _MARK.sub(r"<\1\\|\2|>", content)


def unescape(content: str) -> str:
    """What the parser reads in ``content``: marks lose a backslash, and
    ``<|line|>`` is a line end (as roles need)."""
    return _MARK.sub(lambda m: f"<{m[1][1:]}|{m[2]}|>" if m[1] else "\n" if m[2] == "line" else m[0], content)


def parse(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in ``text``.

    Raises ``ValueError`` where ``text`` isn't a series of whole turns: control
    strings have to alternate, and nothing but a line end stands between turns.
    """
    turns, place = [], 0
    marks = _CONTROL.finditer(text)
    for opening in marks:
        closing = next(marks, None)
        if opening[0] != START or closing is None or closing[0] != END or opening.start() != place:
            raise ValueError(f"no turn begins at {place}")
        role, line, content = text[opening.end():closing.start()].partition("\n")
        place = closing.end() + 1
        if not line or text[closing.end():place] != "\n":
            raise ValueError(f"the turn at {opening.start()} lacks a line end")
        turns.append((unescape(role), unescape(content)))
    if place != len(text):
        raise ValueError(f"no turn begins at {place}")
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as ``parse`` reads it, and where its text begins and ends."""
    for head, body in ((role, text), (escape(role).replace("\n", "<|line|>"), escape(text))):
        turn = f"{START}{head}\n{body}{END}\n"
        try:
            if parse(turn) == [(role, text)]:
                low = len(START) + len(head) + 1
                return turn, low, low + len(body)
        except ValueError:
            pass
    raise ValueError(f"a turn of {len(text)} characters cannot be read back")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the turns of each conversation to parts of about ``PART_CHARS``."""
    def packed(key, part, turns, spans):
        return pa.RecordBatch.from_arrays(
            [pa.array([value], type=field.type) for value, field in zip((key, part, "".join(turns), spans), _FORMATTED)],
            schema=_FORMATTED)

    for key, rows in groupby(_rows(batches), key=lambda row: row[0]):
        part, length, turns, spans = 0, 0, [], []
        for _, role, text in rows:
            turn, low, high = render(role or "", text or "")
            if turns and length + len(turn) > PART_CHARS:
                yield packed(key, part, turns, spans)
                part, length, turns, spans = part + 1, 0, [], []
            if role == TRAINED_ROLE:
                spans.append({"start": length + low, "end": length + high})
            turns.append(turn)
            length += len(turn)
        yield packed(key, part, turns, spans)


def format_chats(turns: DataFrame) -> DataFrame:
    """Training text of every conversation in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns ``conv_id``, ``part``, ``text`` and ``trained``: the places
    in ``text`` (``start`` and ``end``, exclusive, in code points) that the model
    is to learn, which are the assistant's words. A conversation has one part
    unless it is longer than ``PART_CHARS``; its text is then that of its parts
    in order, so that no row grows without bound. Each part holds whole turns.

    Turns stand in the order of ``turn``, nulls first, equal ones by role and
    text; a repeated row is a turn of its own. A null role or text is empty. Rows
    without ``conv_id`` form one conversation. The parts of a conversation are
    returned one after the other in the same partition.
    """
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return map_batches(ordered, _format,
                       "conv_id long, part long, text string, trained array<struct<start: long, end: long>>")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, parts in groupby(_rows(batches), key=lambda row: row[0]):
        turns, trained = hashlib.sha256(), hashlib.sha256()
        n_turns = trained_chars = chars = 0
        for _, _, text, spans in parts:
            for role, content in parse(text):
                n_turns += 1
                turns.update(f"{role}\n{content}\n".encode())
            for span in spans:
                content = unescape(text[span["start"]:span["end"]])
                trained_chars += len(content)
                trained.update(content.encode())
            chars += len(text)
        yield pa.RecordBatch.from_pydict({
            "conv_id": pa.array([key], type=pa.int64()), "n_turns": [n_turns], "turns_sha256": [turns.hexdigest()],
            "loss_chars": [trained_chars], "loss_sha256": [trained.hexdigest()], "formatted_chars": [chars]})


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the result of ``format_chats`` holds, one row for each
    conversation, to compare with the turns that went in.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the text to be learnt, with nothing
    between its pieces; ``formatted_chars`` counts the training text. Texts are
    read as a stream, so a long conversation takes no more memory than a part.
    """
    return map_batches(formatted.select("conv_id", "part", "text", "trained"), _digest,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                       "formatted_chars long")
