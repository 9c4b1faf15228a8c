"""Chat formatting with any template: turn spans and loss masks found by comparing renderings.

The template is a black box from turns to text.  Each turn is found by rendering
the turns before it with and without the turn and comparing the two outputs;
what the template changes in earlier turns is reported, not guessed.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[Sequence[Turn]], str]

CONTEXT = 3  # earlier turns rendered with a turn by templates that treat each turn alone, which takes linear time
START, END = "<|im_start|>", "<|im_end|>"
ROWS = 1000


def escaped(text: str) -> str:
    """``text`` without any ``<|``: one more backslash stands between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: every turn between control strings, which the texts cannot contain."""
    return "".join(f"{START}{_one_line(role)}\n{escaped(text)}{END}\n" for role, text in turns)


def _one_line(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_turn(piece: str) -> Turn:
    """Role and text of one turn as ``marked_turns`` wrote it."""
    role, _, text = piece.removeprefix(START).removesuffix("\n").removesuffix(END).partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
    return role, unescaped(text)


def turn_piece(before: Sequence[Turn], turn: Turn, template: Template) -> tuple[str, int, int, int]:
    """What ``turn`` adds to the rendering, where its own text starts and ends in that, and how many characters
    of the earlier rendering it changed (0 for a template that only appends)."""
    earlier, whole = template(before) if before else "", template([*before, turn])
    same = len(os.path.commonprefix([earlier, whole]))
    # two texts that differ in their only character part where a text begins
    probes = [template([*before, (turn[0], probe)]) for probe in ("a", "b")]
    start = len(os.path.commonprefix(probes))
    end = len(whole) - (len(probes[0]) - start - 1)
    return whole[same:], start - same, end - same, len(earlier) - same


def _ordered(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_turns(turns: DataFrame, template: Template = marked_turns, learned_role: str = "assistant",
                 turns_alone: bool | None = None) -> DataFrame:
    """The formatted conversations, a row per turn, to be joined in the order of ``position``.

    Columns: ``conv_id``, ``position`` from 0, ``piece``, ``loss_start`` and ``loss_end`` (the part of the piece
    that a model learns, in characters; null for other roles) and ``rewritten`` (characters of earlier turns that
    the template changed for this turn; such a template cannot be masked turn by turn).

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Turns follow ``turn``; rows with the same turn follow role
    and text, rows without one come first, and repeated rows are turns of their own.  A null role or text is
    empty, and rows without a ``conv_id`` make one conversation.

    Every turn is rendered after all turns before it, which takes time with the square of a conversation's length.
    ``turns_alone`` declares that ``template`` writes each turn without regard to the others, as ``marked_turns``
    does: then a few turns before it are enough, and only these are held.  Unless given, it holds for
    ``marked_turns`` alone."""
    alone = template is marked_turns if turns_alone is None else turns_alone

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, before = object(), 0, []
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv != current:
                    current, position, before = conv, 0, []
                piece, start, end, rewritten = turn_piece(before, (role, text), template)
                learned = role == learned_role
                rows.append((conv, position, piece, start if learned else None, end if learned else None, rewritten))
                position += 1
                before.append((role, text))
                if alone:
                    del before[:-CONTEXT]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()])],
                names=["conv_id", "position", "piece", "loss_start", "loss_end", "rewritten"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return _ordered(rows, "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(
        run, f"conv_id {kind}, position bigint, piece string, loss_start bigint, loss_end bigint, rewritten bigint")


def read_back(formatted: DataFrame) -> DataFrame:
    """A summary of each conversation as read from its formatted pieces by ``marked_turns``' rules.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed per turn),
    ``loss_chars`` and ``loss_sha256`` (all text under the loss mask) and ``formatted_chars``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summary():
            return [conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

        conv, n_turns, done, schema = None, 0, [], None
        for batch in batches:
            schema = batch.schema.field(0).type
            for own, piece, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if own != conv or not n_turns:
                    if n_turns:
                        done.append(summary())
                    conv, n_turns, loss_chars, chars = own, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                role, text = read_turn(piece)
                turns.update(f"{role}\n{text}\n".encode())
                if start is not None:
                    learned = unescaped(piece[start:end])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                n_turns, chars = n_turns + 1, chars + len(piece)
            if len(done) >= ROWS:
                yield _summaries(done, schema)
                done = []
        if n_turns:
            yield _summaries([*done, summary()], schema)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (_ordered(formatted, "position").select("conv_id", "piece", "loss_start", "loss_end")
            .mapInArrow(run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint"))


def _summaries(rows: list[list], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
        names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
