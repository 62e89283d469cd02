"""Conversations as training windows with a loss mask, and the turns read back from them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.token_counts import SPLIT_PATTERN, encode_text, read_ranks

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Starts and rests of control strings, this template's and those of other common ones.  In a
#: text, a backslash goes between start and rest; where backslashes stand already, one more.
_CONTROL = re.compile(r"(<)(\\*)(?=\||/?s>)|(\[)(\\*)(?=/?INST\])|(<<)(\\*)(?=/?SYS>>)")
_ESCAPED = re.compile(r"(<)\\(\\*)(?=\||/?s>)|(\[)\\(\\*)(?=/?INST\])|(<<)\\(\\*)(?=/?SYS>>)")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back exactly."""
    return _CONTROL.sub(lambda m: (m[1] or m[3] or m[5]) + "\\" + (m[2] or m[4] or m[6] or ""), text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: (m[1] or m[3] or m[5]) + (m[2] or m[4] or m[6] or ""), text)


def format_turn(role: str, text: str) -> str:
    return f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}"


def parse_turns(window: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(window)]


@dataclass
class Conversation:
    """The part of a conversation that its next windows still need."""

    id: int | None
    system: tuple | None = None
    recent: list = field(default_factory=list)  # turns already shown, which the next window may repeat
    turns: list = field(default_factory=list)  # (role, formatted turn, tokens) yet to be shown
    window: int = 0


def cut_windows(c: Conversation, budget: int, history: int, last: bool) -> Iterator[tuple]:
    """Windows over the waiting turns: all of them if ``last``, else those that are surely full.

    A window has the system turn, up to ``history`` earlier turns, and as many new turns as the
    prefix sums of their tokens allow, one at least.  Repeated turns may use half of the budget.
    """
    while c.turns:
        repeated = [c.system] if c.system else []
        used = sum(t[2] for t in repeated)
        back = []
        for turn in reversed(c.recent):
            if used + turn[2] > budget // 2:
                break
            used += turn[2]
            back.insert(0, turn)
        sums = np.cumsum([t[2] for t in c.turns])
        n = max(1, int(np.searchsorted(sums, budget - used, "right")))
        if n >= len(c.turns) and not last:
            return
        shown, c.turns = c.turns[:n], c.turns[n:]
        repeated += back
        spans, at, parts = [], sum(len(t[1]) for t in repeated), [t[1] for t in repeated]
        for role, turn, _ in shown:
            if role == "assistant":
                spans.append((at + turn.index(TEXT) + len(TEXT), at + len(turn) - len(END)))
            at += len(turn)
            parts.append(turn)
        yield c.id, c.window, "".join(parts), spans, len(repeated), used + int(sums[n - 1])
        if c.window == 0 and shown[0][0] == "system":
            c.system, shown = shown[0], shown[1:]
        c.recent = [*c.recent, *shown][-history:] if history else []
        c.window += 1


def _formatting(ranks, budget: int, history: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("turns", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, numbers, texts, spans, repeated, tokens = map(list, zip(*rows))
            spans = pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], kind)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()), pa.array(texts, pa.string()), spans,
                 pa.array(repeated, pa.int64()), pa.array(tokens, pa.int64())],
                names=["id", "window", "text", "loss", "n_repeated", "n_tokens"])

        now, rows = None, []
        for batch in batches:
            for id_, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.id != id_:
                    rows += cut_windows(now, budget, history, True) if now else []
                    now = Conversation(id_)
                turn = format_turn(role or "", text or "")
                now.turns.append((role or "", turn, len(encode_text(coder, turn))))
                if len(now.turns) % 16 == 0:
                    rows += cut_windows(now, budget, history, False)
            if rows:
                yield batch_of(rows)
                rows = []
        if now:
            yield batch_of(list(cut_windows(now, budget, history, True)))

    return run


def format_conversations(turns: DataFrame, rank_file: str, budget: int = 2048, history: int = 2,
                         id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """``(id_col, window, text, loss, n_repeated, n_tokens)``: every conversation as windows.

    ``loss`` has the spans of characters that a model should learn to write: the assistant's
    texts, each in the first window that shows it.  The first ``n_repeated`` turns of a window
    repeat earlier ones.  A turn longer than ``budget`` tokens gets a window of its own, whole.

    Turns follow ``turn_col``; equal and NULL places are ordered by role and text, NULLs first.
    NULL roles and texts count as empty, repeated rows as turns of their own, and rows with a
    NULL id as one conversation.  A task reads sorted turns as a stream and holds one window's
    worth of them, however long the conversation.  Windows of a conversation stay together, in
    order.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(rank_file))  # a vocabulary: a few MB
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
            .mapInArrow(_formatting(ranks, budget, history),
                        "id long, window long, text string, loss array<struct<start:long,end:long>>, n_repeated long, n_tokens long")
            .withColumnRenamed("id", id_col))


def conversation_digests(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the windows of each conversation hold, read back from their text and loss spans.

    Expects the windows as ``format_conversations`` returns them.  Repeated turns count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        state, rows = None, []

        def closed() -> list:
            id_, n, turns, chars, loss, size = state
            return [(id_, n, turns.hexdigest(), chars, loss.hexdigest(), size)]

        for batch in batches:
            for id_, text, spans, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != id_:
                    rows += closed() if state else []
                    state = [id_, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse_turns(text)[repeated:]:
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    said = unescape(text[span["start"]: span["end"]])
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                rows = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*closed()), kinds)], names=names)

    return (windows.select(F.col(id_col).alias("id"), "text", "loss", "n_repeated")
            .mapInArrow(run, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
            .withColumnRenamed("id", id_col))
