"""Conversations as training text, with a template that can be read back.

A turn is ``### role: text</turn>`` and a line break. A parser reads rendered turns back; if
what it recovers differs from the source, backslashes and then markers inside the text are
escaped, until both are the same. Turns are rendered and parsed each on their own, so a
conversation of any length is the plain sequence of its turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
TRAINED_ROLE = "assistant"

_TOKEN = re.compile(r"\\.|### ((?:\\.|[^\\:\n])*): |</turn>", re.S)
_ESCAPES = ((re.compile(r"\\"), r"\\\\"), (re.compile(r"(?=### |</turn>)"), r"\\"))

TURN = "struct<formatted: string, loss_from: long, loss_to: long>"
_TURN = pa.struct([("formatted", pa.string()), ("loss_from", pa.int64()), ("loss_to", pa.int64())])


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns; a marker out of place gives other turns."""
    turns, role, start = [], None, 0
    for token in _TOKEN.finditer(formatted):
        if token[0][0] == "\\":
            continue
        if role is not None:
            turns.append((role, unescape(formatted[start : token.start()])))
        role, start = (None if token[1] is None else unescape(token[1])), token.end()
    return turns if role is None else [*turns, (role, unescape(formatted[start:]))]


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text lies in it."""
    name = re.sub(r"([\\:\n]|### |</turn>)", r"\\\1", role)
    body, head = text, f"### {name}: "
    for pattern, escaped in _ESCAPES:
        if parse(head + body + END) == [(role, text)]:
            break
        body = pattern.sub(escaped, body)
    return head + body + END, len(head), len(head) + len(body)


def _render_all(roles: pa.Array, texts: pa.Array) -> pa.Array:
    rows = []
    for role, text in zip(roles.to_pylist(), texts.to_pylist()):
        formatted, start, end = render(role, text)
        rows.append((formatted, start, end if role == TRAINED_ROLE else start))
    return pa.array([dict(zip(("formatted", "loss_from", "loss_to"), row)) for row in rows], _TURN)


def format_turns(turns: DataFrame) -> DataFrame:
    """One row for each of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): ``conv_id``,
    ``turn``, ``formatted`` and the part of it to train on, ``loss_from`` to ``loss_to`` in
    characters, which is empty unless the assistant speaks. A null role or text is empty;
    other columns are ignored."""
    turn = F.arrow_udf(_render_all, TURN)(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return turns.select("conv_id", "turn", turn.alias("t")).select("conv_id", "turn", "t.*")


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation of ``format_turns``: number and digest of the turns that the parser
    recovers, and of the text to train on.

    Turns go by ``turn``, null first; equal ones by their text. A conversation streams through
    one task, which holds a single turn and the running digests.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in DIGESTS.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        at, state, ended = None, None, []

        def close() -> None:
            n, turns, loss_chars, loss, chars = state
            ended.append((at[0], n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        def flush() -> pa.RecordBatch:
            columns = [pa.array([row[i] for row in ended], kind) for i, kind in enumerate(types)]
            ended.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for conv_id, text, start, end in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                if at != (conv_id,):
                    if at:
                        close()
                    at, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                trained = unescape(text[start:end])
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(text)
            yield flush()
        if at:
            close()
            yield flush()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_from", "loss_to").mapInArrow(run, DIGESTS)
