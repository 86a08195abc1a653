"""Format conversations with any chat template and find each turn in the result.

A template is a function from a list of (role, text) turns to a string, and
nothing else is known about it.  The turns are rendered one by one with those
before them: what a turn adds to the output is its span.  A template whose
output for more turns does not start with that for fewer rewrites history, and
its conversations are reported instead of masked.  Rendering a turn again with
two other texts shows where inside the span its text lies.

Rendering all earlier turns each time takes time that grows with the square of
a conversation's length.  Where a template's output for a turn never depends on
other turns, callers can pass ``turns_apart``; each turn is then rendered by itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]


def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: ``<|turn|>role<|text|>text<|end|>`` for each turn."""
    return "".join(f"<|turn|>{_escape(role)}<|text|>{_escape(text)}<|end|>" for role, text in turns)


def _escape(text: str) -> str:
    r"""Break up ``<|`` by a backslash, and lengthen runs of backslashes that stand there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turn(formatted: str) -> Turn:
    """The turn that :func:`marked_turns` has written."""
    role, text = re.fullmatch(r"<\|turn\|>(.*?)<\|text\|>(.*)<\|end\|>", formatted, re.DOTALL).groups()
    return unescape(role), unescape(text)


def locate_turns(render: Template, turns: Iterator[Turn], turns_apart: bool = False) -> Iterator[tuple[str, int, int] | None]:
    """For each turn, what it adds to the output and where its text lies in that.

    Gives None from the first turn on that changes earlier output.  Each turn is
    rendered with all before it, or alone with ``turns_apart``.
    """
    earlier: list[Turn] = []
    before = ""
    for role, text in turns:
        after, one, other = (render([*earlier, (role, t)]) for t in (text, "a", "b"))
        if not all(x.startswith(before) for x in (after, one, other)):
            yield None
            break
        known = len(before)
        begin = len(commonprefix([one[known:], other[known:]]))
        tail = len(one) - known - begin - 1
        yield after[known:], begin, len(after) - tail - known
        if not turns_apart:
            earlier.append((role, text))
            before = after
    for _ in turns:
        yield None


def format_turns(conversations: DataFrame, render: Template = marked_turns, turns_apart: bool = False) -> DataFrame:
    """Render every conversation, one row for each turn.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``,
    ``position`` (from 0), ``offset`` (of the turn in the conversation's
    output, in characters), ``formatted`` (its part of the output),
    ``text_begin`` and ``text_end`` (of its text within that) and ``in_loss``
    (whether the assistant wrote it).  Joined by position, the parts are the
    whole output.  Where the template rewrites history, ``formatted`` and what
    depends on it are null.

    Rows follow each other by turn, nulls first, and then by role and text, so
    ties and repeated rows have a fixed order.  A null role or text counts as
    empty.  Other columns are neither read nor returned; an empty table gives
    an empty one.  Partitions are sorted by conversation.  The task holds the
    turns of one conversation; with ``turns_apart``, it streams through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "position", "offset", "formatted", "text_begin", "text_end", "in_loss"]
        schema = None
        started, conversation, waiting, located, position, offset = False, None, [], None, 0, 0
        for batch in batches:
            out = []
            schema = schema or pa.schema(list(zip(names, [batch["conv_id"].type, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()])))
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if not started or conv != conversation:
                    started, conversation, waiting, position, offset = True, conv, [], 0, 0
                    located = locate_turns(render, iter(waiting.pop, None), turns_apart)
                waiting.append((role, text))
                found = next(located)
                formatted, begin, end = found or (None, None, None)
                out.append((conv, position, offset if found else None, formatted, begin, end, role == "assistant"))
                position += 1
                offset += len(formatted or "")
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out else [pa.array([], f.type) for f in schema], schema=schema)

    given = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = given.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, position long, offset long, "
                                   "formatted string, text_begin long, text_end long, in_loss boolean")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format with :func:`marked_turns` and read everything back from the output.

    Returns for each conversation ``n_turns``, the SHA-256 of its turns (role
    and text, each with a line feed behind it), the length and SHA-256 of what
    the loss mask covers, and ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Conversations come whole and in order, as format_turns leaves them.
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state, id_type = None, None
        emit = lambda s: pa.record_batch([pa.array([s[0]], id_type), pa.array([s[1]], pa.int64()), pa.array([s[2].hexdigest()]), pa.array([s[3]], pa.int64()),
                                          pa.array([s[4].hexdigest()]), pa.array([s[5]], pa.int64())], names)
        for batch in batches:
            id_type = batch["conv_id"].type
            done = []
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if state:
                        done.append(emit(state))
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update("".join(f"{part}\n" for part in read_turn(row["formatted"])).encode())
                if row["in_loss"]:
                    text = unescape(row["formatted"][row["text_begin"]:row["text_end"]])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(row["formatted"])
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if state:
            yield emit(state)

    conv = conversations.schema["conv_id"].dataType.simpleString()
    return format_turns(conversations).mapInArrow(
        run, f"conv_id {conv}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
