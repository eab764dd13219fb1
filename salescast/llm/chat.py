"""Chat formatting in budgeted windows.

A conversation becomes one or more training texts of a bounded number of tokens.
Prefix sums of the turns' tokens choose spans of whole turns. Every window starts
with the system turn and a few turns of history, which are left out of the loss, so
each assistant turn is learnt exactly once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as Over
from pyspark.sql import functions as F

from salescast.llm.staging import broadcast_if_small, map_batches, staged
from salescast.llm.tokens import read_tokenizer, word_tokenizer

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
#: Conversations with more turns are split over tasks, about so many turns each.
SEGMENT_TURNS = 4096
#: Turn numbers counted together to find each turn's place.
_BUCKET = 256
#: Windows that a task holds before it passes them on.
_HELD_WINDOWS = 64
#: Tokens of a turn's marks.
_MARKS = 6
_START, _END = "<|im_start|>", "<|im_end|>\n"


def escape(text: str) -> str:
    """``text`` without the control mark ``<|``; :func:`unescape` undoes it."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role(role: str | None) -> str:
    return escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Turn(NamedTuple):
    role: str | None
    text: str
    tokens: int


class Window(NamedTuple):
    """A training text; its first ``repeated`` turns were given before. ``loss`` holds (start, end) of what is learnt."""

    text: str
    repeated: int
    loss: list[tuple[int, int]]
    tokens: int


def _write(context: list[Turn], turns: list[Turn]) -> Window:
    parts, loss, at = [], [], 0
    for i, turn in enumerate([*context, *turns]):
        head, body = f"{_START}{_role(turn.role)}\n", escape(turn.text)
        if turn.role == "assistant" and i >= len(context):
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, _END]
        at += len(head) + len(body) + len(_END)
    return Window("".join(parts), len(context), loss, sum(t.tokens for t in context) + sum(t.tokens for t in turns))


def windows(turns: list[Turn], system: Turn | None = None, history: list[Turn] = (), budget: int = WINDOW_TOKENS, history_budget: int = HISTORY_TOKENS) -> Iterator[Window]:
    """Windows over ``turns``, after turns ``history`` and with the ``system`` turn ahead of each.

    A turn that is too long for the budget gets a window without history, which then exceeds it.
    """
    whole = [*history, *turns]
    ends = np.cumsum([0] + [t.tokens for t in whole])
    start = len(history)
    while start < len(whole):
        ahead = [system] if system is not None and system is not whole[start] else []
        room = budget - sum(t.tokens for t in ahead)
        back = min(start, int(np.searchsorted(ends, ends[start] - history_budget)))
        while back < start and (whole[back] is system or ends[start + 1] - ends[back] > room):
            back += 1
        end = max(start + 1, int(np.searchsorted(ends, ends[back] + room, side="right")) - 1)
        yield _write([*ahead, *(t for t in whole[back:start] if t is not system)], whole[start:end])
        start = end


_WINDOW_DDL = "conv_id long, segment long, part int, window int, text string, repeated int, loss array<struct<start:int,end:int>>, tokens int"
_LOSS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_WINDOW = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("part", pa.int32()), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()), ("loss", _LOSS), ("tokens", pa.int32())])


def _segments(rows: DataFrame, segment_turns: int, history_turns: int) -> DataFrame:
    """(conv_id, bucket, segment, near_end) for conversations of more than ``segment_turns`` turns.

    Turns are counted by buckets of their numbers, so gaps between numbers don't
    matter and no task sorts a whole conversation. ``near_end`` marks the last
    buckets of a segment that hold what the next one may repeat.
    """
    counts = staged(rows.groupBy("conv_id", "bucket").agg(F.count("*").alias("turns")), "turn-counts")
    long = counts.groupBy("conv_id").agg(F.sum("turns").alias("all")).where(F.col("all") > segment_turns).select("conv_id")
    order = Over.partitionBy("conv_id").orderBy("bucket")
    placed = counts.join(long, "conv_id").withColumn("before", F.sum("turns").over(order) - F.col("turns"))
    # A large bucket may reach over several multiples; segments are still numbered without gaps.
    placed = placed.withColumn("segment", F.floor(F.col("before") / segment_turns))
    placed = placed.withColumn("segment", (F.dense_rank().over(Over.partitionBy("conv_id").orderBy("segment")) - 1).cast("long"))
    end = F.max(F.col("before") + F.col("turns")).over(Over.partitionBy("conv_id", "segment"))
    return staged(placed.select("conv_id", "bucket", "segment", (end - F.col("before") - F.col("turns") < history_turns).alias("near_end")), "segments")


def format_conversations(
    conversations: DataFrame, tokenizer_path: str, budget: int = WINDOW_TOKENS, history_budget: int = HISTORY_TOKENS, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Training windows of all conversations (conv_id, turn, role, text).

    Turns go by number, null first, then by role and text; repeated rows are turns of their own.
    Null texts are empty. The conversation's first system turn leads every
    window, unless it comes so late that earlier windows are written by then
    (64 windows, in conversations of up to ``segment_turns`` turns). Longer ones are cut
    into segments, to which the system turn and the last turns before are copied, so
    no task needs a whole conversation.
    """
    spec = read_tokenizer(tokenizer_path)
    # As many turns as the history can hold if they are empty.
    history_turns = max(1, history_budget // _MARKS)
    # Rows without a turn number are a bucket before all others.
    bucket = F.coalesce(F.floor(F.col("turn") / _BUCKET), F.lit(-(1 << 60)))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").withColumn("bucket", bucket)
    segments = broadcast_if_small(_segments(rows, segment_turns, history_turns))
    rows = rows.join(segments, ["conv_id", "bucket"], "left").withColumns({"segment": F.coalesce("segment", F.lit(0)), "kind": F.lit(3)}).drop("bucket")
    split = rows.where("near_end is not null")
    system = split.where("role = 'system'").groupBy("conv_id").agg(F.min(F.struct("turn", "role", "text", "segment")).alias("s"))
    led = segments.select("conv_id", F.col("segment").alias("into")).distinct().join(system, "conv_id")
    own = F.when(F.col("into") == F.col("s.segment"), 0).otherwise(1)
    led = led.select("conv_id", "s.turn", "s.role", "s.text", F.col("into").alias("segment"), own.alias("kind"))
    tail = split.where("near_end").withColumns({"segment": F.col("segment") + 1, "kind": F.lit(2)})
    columns = ["conv_id", "segment", "kind", "turn", "role", "text"]
    ordered = (
        rows.select(columns).union(led.select(columns)).union(tail.select(columns))
        .repartition("conv_id", "segment")
        .sortWithinPartitions(*columns)
        .select("conv_id", "segment", "kind", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(spec)
        key, part, system, awaited, history, turns, tokens = None, 0, None, False, [], [], 0

        def batch_of(found: list[Window]) -> Iterator[pa.RecordBatch]:
            made = [(*key, part, i, *w) for i, w in enumerate(found)]
            if made:
                columns = [*zip(*made)]
                columns[6] = [[{"start": a, "end": b} for a, b in spans] for spans in columns[6]]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _WINDOW)], schema=_WINDOW)

        for batch in batches:
            for conv_id, at, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv_id, at) != key:
                    if turns:
                        yield from batch_of([*windows(turns, system, history, budget, history_budget)])
                    key, part, system, awaited, history, turns, tokens = (conv_id, at), 0, None, False, [], [], 0
                elif tokens > _HELD_WINDOWS * budget:
                    # The last window may go on, so its turns stay.
                    *found, last = windows(turns, system, history, budget, history_budget)
                    yield from batch_of(found)
                    left = len(turns) - (last.text.count(_START) - last.repeated)
                    part, history, turns = part + 1, [*history, *turns[:left]][-history_turns:], turns[left:]
                    tokens = sum(t.tokens for t in turns)
                turn = Turn(role, text or "", len(tokenizer.encode(text)) // 4 + _MARKS)
                if kind == 3 and role == "system" and awaited:
                    turn, awaited = system, False
                if role == "system" and system is None:
                    system, awaited = turn, kind == 0
                if kind == 2 and (system is None or (role, turn.text) != (system.role, system.text)):
                    history = [*history[1 - history_turns :], turn]
                elif kind == 3:
                    turns.append(turn)
                    tokens += turn.tokens
        if turns:
            yield from batch_of([*windows(turns, system, history, budget, history_budget)])

    return map_batches(ordered, run, _WINDOW_DDL)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in a formatted text."""
    for part in text.split(_START)[1:]:
        role, body = part.split("\n", 1)
        yield _plain_role(role), unescape(body.removesuffix(_END))


def _streamed(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    ordered = df.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "part", "window")
    return map_batches(ordered.select("conv_id", "text", "repeated", "loss"), run, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Number and SHA-256 of the turns, and length and SHA-256 of the learnt text, read back from the windows.

    A digest needs its conversation's windows in order, so they pass through one
    task as a stream; none is held.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def row() -> list:
            turns, loss, n, learnt, chars = state
            return [key, n, turns.hexdigest(), learnt, loss.hexdigest(), chars]

        for batch in batches:
            done = []
            for conv_id, text, repeated, spans in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != key:
                    if state is not None:
                        done.append(row())
                    key, state = conv_id, [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                for i, (role, body) in enumerate(read_turns(text)):
                    if i >= repeated:
                        state[0].update(f"{role}\n{body}\n".encode())
                        state[2] += 1
                for span in spans:
                    learnt = unescape(text[span["start"] : span["end"]])
                    state[1].update(learnt.encode())
                    state[3] += len(learnt)
                state[4] += len(text)
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], names=names)
        if state is not None:
            yield pa.record_batch([pa.array([x]) for x in row()], names=names)

    return _streamed(formatted, run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
