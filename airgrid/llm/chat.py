"""Formatting conversations for training, with the template as a black box.

The template is any function from a list of (role, text) turns to one string.
It is called on growing prefixes of a conversation; what the output gains from
one prefix to the next is that turn's span, and what stands around a probe text
shows where the turn's own text lies in it.  A template whose output no longer
starts with the previous output has rewritten history, which is reported.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
PROBE = "\ue000"
# Turns before the current one that a template gets to see if it treats each turn alone.
CONTEXT_TURNS = 1
LOSS_ROLE = "assistant"


def escape(text: str) -> str:
    """Put one more backslash into whatever looks like the opening of a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between start and end marks, its role on the first line."""
    return "".join(f"{START}{escape_role(role)}\n{escape(text)}{END}\n" for role, text in turns)


marked_turns.each_turn_alone = True


def read_turn(piece: str) -> Turn:
    """The turn that ``marked_turns`` wrote as ``piece``."""
    role, _, text = piece[len(START) : piece.rindex(END)].partition("\n")
    return unescape_role(role), unescape(text)


def locate(context: list[Turn], turn: Turn, before: str, template: Template) -> tuple[str, int, int, bool, str]:
    """Render one more turn: (its piece, text start, text end, history rewritten, whole output)."""
    after = template([*context, turn])
    kept = len(before)
    rewritten = not after.startswith(before)
    if rewritten:
        kept = next((i for i, (a, b) in enumerate(zip(before, after)) if a != b), min(len(before), len(after)))
    head, _, tail = template([*context, (turn[0], PROBE)]).rpartition(PROBE)
    start, end = len(head), len(after) - len(tail)
    if not after.startswith(head) or not after.endswith(tail) or end < start:
        start = end = kept  # the template doesn't show the text as one span
    return after[kept:], start - kept, end - kept, rewritten, after


def format_turns(
    turns: DataFrame, template: Template = marked_turns, context_turns: int | None = None
) -> DataFrame:
    """Format conversations turn by turn, in order.

    ``turns`` has conv_id, turn, role and text.  Turns come in the order of
    ``turn`` (null first), then role and text, so ties have one order too; a
    repeated row is a repeated turn, and a null role or text is empty.  Returns
    conv_id, piece (the turn's share of the output), text_start and text_end
    (where its text lies in the piece), loss (whether a model learns the text)
    and rewritten.  Joined in order, a conversation's pieces are its whole
    output, unless a piece is marked as rewritten.

    The template sees all turns so far.  One whose attribute ``each_turn_alone``
    is true sees the last few only, so that conversations of any length stream
    through a task.  ``context_turns`` sets another number for any template;
    rewriting further back then goes unnoticed.
    """
    if context_turns is None and getattr(template, "each_turn_alone", False):
        context_turns = CONTEXT_TURNS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, context, before = object(), deque(maxlen=context_turns), ""
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for conv, role, text in zip(ids, batch.column(1).to_pylist(), batch.column(2)):
                if conv != current:
                    current, before = conv, ""  # some templates need a turn
                    context.clear()
                turn = (role or "", text.as_py() or "")
                piece, start, end, rewritten, before = locate(list(context), turn, before, template)
                rows.append((piece, start, end, role == LOSS_ROLE, rewritten))
                dropped = len(context) == context_turns
                context.append(turn)
                if dropped:
                    before = template(list(context)) if context else ""
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
            found = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            names = ["conv_id", "piece", "text_start", "text_end", "loss", "rewritten"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=names)

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, piece string, text_start long, text_end long, loss boolean, rewritten boolean"
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(run, schema)
    )


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Read the output of ``format_turns`` back, one row per conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (all text a model learns, unescaped),
    formatted_chars and rewritten.  The digests run over a conversation's turns
    in order, so each conversation is read by one task, a turn at a time.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "rewritten"]
    id_kind = formatted.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        state = None
        for batch in batches:
            kind = batch.column(0).type
            for conv, piece, start, end, loss, rewritten in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != conv:
                    if state:
                        done.append(close(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, False]
                role, text = read_turn(piece)
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                if loss:
                    learned = unescape(piece[start:end])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(piece)
                state[6] |= rewritten
            yield table(done, kind)
            done = []
        if state:
            yield table([close(state)], kind)

    def close(state: list) -> tuple:
        return (*state[:2], state[2].hexdigest(), state[3], state[4].hexdigest(), *state[5:])

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    schema = (
        f"conv_id {id_kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long, rewritten boolean"
    )
    return formatted.mapInArrow(run, schema)
