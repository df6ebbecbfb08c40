"""Conversations as training text, with marks on what the assistant wrote, and back again.

Control strings that occur inside a text get a backslash behind their first
character, and one more if they already have some, so the format's own marks
are the only ones and every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.templates import compile_template

TEMPLATE = (
    "<s>{% for m in messages %}"
    "{% if m.role == 'user' %}[INST] {{ m.text|escape }} [/INST]"
    "{% elif m.role == 'system' %}<<SYS>>{{ m.text|escape }}<</SYS>>"
    "{% elif m.role == 'assistant' %}{% generation %}{{ m.text|escape }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ m.role|escape }}[/ROLE]{{ m.text|escape }}</s>{% endif %}"
    "{% endfor %}")
_REST = r"(?=/?s>|</?SYS>>|/?INST\]|/?ROLE\])"
_PLAIN, _ESCAPED = re.compile(r"([<\[]\\*)" + _REST), re.compile(r"([<\[]\\*)\\" + _REST)
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>>(?P<system>.*?)<</SYS>>"
                   r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>|(?P<assistant>.*?)</s>", re.DOTALL)
PART_CHARS = 1 << 22


def escape(text: str | None) -> str:
    return _PLAIN.sub(r"\1\\", text or "")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of one formatted conversation, given in parts."""
    held, at = "", len("<s>")
    for part in parts:
        held, at = held[at:] + part if held else part, 0 if held else at
        while found := _TURN.match(held, at):
            role = found.lastgroup
            yield (unescape(found["role"]) if role == "other" else role), unescape(found[role])
            at = found.end()
    if held[at:]:
        raise ValueError("the conversation ends within a turn")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _format(batches: Iterator[pa.RecordBatch], template: str, part_chars: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    render = compile_template(template, {"escape": escape})
    kinds = {"id": id_type, "part": pa.int32(), "text": pa.string(), "learned": pa.list_(pa.list_(pa.int32()))}

    def batch(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))

    rows, waiting = [], 0
    for key, turns in groupby(_rows(batches), key=lambda r: r[0]):
        pieces, spans, size, part = [], [], 0, 0
        for text, learned in render(messages=({"role": r[2], "text": r[3]} for r in turns)):
            if size and size + len(text) > part_chars:
                rows.append((key, part, "".join(pieces), spans))
                yield batch(rows)
                rows, waiting, pieces, spans, size, part = [], 0, [], [], 0, part + 1
            if learned and text:
                spans.append([size, size + len(text)])
            pieces.append(text)
            size += len(text)
        rows.append((key, part, "".join(pieces), spans))
        waiting += size
        if waiting > part_chars:
            yield batch(rows)
            rows, waiting = [], 0
    if rows:
        yield batch(rows)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """(id, part, text, learned) from rows (conv_id, turn, role, text), one row per conversation.

    ``learned`` holds the [start, end) character spans of the marked text. A
    conversation of more than ``part_chars`` characters comes as several rows
    in order, so none has to fit in memory. Turns are ordered by turn, null
    first, then role and text; repeated rows are turns like any other. Null
    roles and texts count as empty, and rows without an id form one
    conversation.
    """
    kind = turns.select("conv_id").schema[0].dataType
    empty = pa.schema(turns.sparkSession.createDataFrame([], turns.select("conv_id").schema).toArrow().schema)
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(
        partial(_format, template=template, part_chars=part_chars, id_type=empty[0].type),
        f"id {kind.simpleString()}, part int, text string, learned array<array<int>>")


def _summaries(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    rows = []
    for key, parts in groupby(_rows(batches), key=lambda r: r[0]):
        loss, turns, chars, learned, n = hashlib.sha256(), hashlib.sha256(), 0, 0, 0

        def texts():
            nonlocal chars, learned
            for _, _, text, spans in parts:
                chars += len(text)
                for start, end in spans:
                    own = unescape(text[start:end])
                    learned += len(own)
                    loss.update(own.encode())
                yield text

        for role, text in read_turns(texts()):
            turns.update(f"{role}\n{text}\n".encode())
            n += 1
        rows.append((key, n, turns.hexdigest(), learned, loss.hexdigest(), chars))
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def summaries(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, one row each.

    Takes the rows of ``format_conversations`` in the order it gives them.
    Returns id, n_turns, turns_sha256 (role and text of each turn, a line
    break after either), loss_chars and loss_sha256 (the marked texts), and
    formatted_chars.
    """
    kind = formatted.schema["id"].dataType
    empty = formatted.sparkSession.createDataFrame([], formatted.select("id").schema).toArrow().schema
    return formatted.mapInArrow(
        partial(_summaries, id_type=empty[0].type),
        f"id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")
