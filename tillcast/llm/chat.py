"""Formatting conversations as training windows within a token budget."""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tokens import token_ids

OPEN, MIDDLE, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"
#: A control string of any common chat template begins with one of these characters, then one of these strings.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>|start_of_turn|end_of_turn)"
_TO_ESCAPE = re.compile(rf"([<\[]\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[]\\*)\\{_CONTROL}")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """Put a backslash into whatever a chat template could take for a control string; `unescape` takes it out."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    tokens: int


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    budget: int = 2048, history: int = 512, tokenizer_dir: str | None = None,
) -> DataFrame:
    """Format every conversation as windows of whole turns, of `budget` tokens if its turns allow.

    Returns one row per window: (id_col, window, text, repeated, loss_starts, loss_lengths). A window opens with the
    system turn, repeats the latest turns that fit into `history` tokens, and goes on with new turns while they fit.
    A window always has a new turn, so a turn above the budget has a window of its own, never cut. `repeated` counts
    the turns that earlier windows have as well. The loss spans, in code points of `text`, are the texts of new
    assistant turns; repeated ones are masked, so that each is learned once.

    Turns are read in the order of `turn_col` (null first), then role and text, so that ties and repeated rows have a
    fixed order. A null role or text is empty; a line break in a role becomes a space. Rows with a null id form one
    conversation. Other columns are not read. Conversations are streamed, and only recent turns are held.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    kind = turns.schema[id_col].dataType.simpleString()
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.translate(F.coalesce(role_col, F.lit("")), "\n", " ").alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    windows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text").mapInArrow(
        lambda b: _windows(b, budget, history, folder),
        f"id {kind}, window long, text string, repeated long, loss_starts array<long>, loss_lengths array<long>",
    )
    return windows.withColumnRenamed("id", id_col)


def _conversations(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[object, bool, list]]:
    """Rows in order, as (id, whether a new conversation begins, values of `columns`)."""
    last: object = object()
    for batch in batches:
        for key, *values in zip(batch["id"].to_pylist(), *(batch[c].to_pylist() for c in columns), strict=True):
            yield key, key != last, values
            last = key


def _windows(batches: Iterator[pa.RecordBatch], budget: int, history: int, folder: str) -> Iterator[pa.RecordBatch]:
    names = ["id", "window", "text", "repeated", "loss_starts", "loss_lengths"]
    schema: pa.Schema | None = None
    out: list[tuple] = []
    size = 0

    def typed(batches):
        nonlocal schema
        for b in batches:
            longs = pa.list_(pa.int64())
            schema = pa.schema(list(zip(names, (b["id"].type, pa.int64(), pa.string(), pa.int64(), longs, longs), strict=True)))
            yield b

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict({n: [w[k] for w in out] for k, n in enumerate(names)}, schema)
        out.clear()
        return batch

    planner: Planner | None = None
    for key, new, (role, text) in _conversations(typed(batches), ["role", "text"]):
        done = []
        if new:
            done = planner.close() if planner else []
            planner = Planner(key, budget, history)
        turn = Turn(role, text, len(token_ids(f"{OPEN}{role}{MIDDLE}{escape(text)}{CLOSE}", folder)))
        done += planner.add(turn)
        out += done
        size += sum(len(w[2]) for w in done)
        if size > 4_000_000:
            yield flushed()
            size = 0
    if planner:
        out += planner.close()
    if out:
        yield flushed()


class Planner:
    """Chooses the windows of one conversation from running sums of its turns' tokens."""

    def __init__(self, key: object, budget: int, history: int):
        self.key, self.budget, self.history = key, budget, history
        self.system: Turn | None = None
        self.recent: deque[Turn] = deque()
        self.window = self.seen = 0
        self.repeated: list[Turn] = []
        self.fresh: list[Turn] = []
        self.used = self.recent_tokens = 0

    def add(self, turn: Turn) -> list[tuple]:
        """Take the next turn; return the window that it doesn't fit into, if any."""
        done = []
        if self.fresh and self.used + turn.tokens > self.budget:
            done = self.close()
            self.repeated = [self.system] if self.system else []
            room = self.budget - turn.tokens - sum(t.tokens for t in self.repeated)
            kept: list[Turn] = []
            for t in reversed(self.recent):
                room -= t.tokens
                if room < 0:
                    break
                kept.append(t)
            self.repeated += reversed(kept)
            self.used = sum(t.tokens for t in self.repeated)
        self.fresh.append(turn)
        self.used += turn.tokens
        if not self.seen and turn.role == "system":
            self.system = turn
        else:
            self.recent.append(turn)
            self.recent_tokens += turn.tokens
            while self.recent_tokens > self.history:
                self.recent_tokens -= self.recent.popleft().tokens
        self.seen += 1
        return done

    def close(self) -> list[tuple]:
        """The current window."""
        if not self.fresh:
            return []
        text, starts, lengths, at = [], [], [], 0
        for k, turn in enumerate([*self.repeated, *self.fresh]):
            body = escape(turn.text)
            begin = at + len(OPEN) + len(turn.role) + len(MIDDLE)
            if k >= len(self.repeated) and turn.role == "assistant":
                starts.append(begin)
                lengths.append(len(body))
            text += [OPEN, turn.role, MIDDLE, body, CLOSE]
            at = begin + len(body) + len(CLOSE)
        window = (self.key, self.window, "".join(text), len(self.repeated), starts, lengths)
        self.window += 1
        self.repeated, self.fresh, self.used = [], [], 0
        return [window]


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted window."""
    return [(role, unescape(body)) for role, body in _TURN.findall(text)]


def conversation_digests(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What formatted windows hold, read back from them: one row per conversation.

    Returns (id_col, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars). turns_sha256 covers role, line
    break, text and line break of every turn, counted once; loss_sha256 covers all texts under the loss mask, without
    escapes. Equal digests before and after a format change show that nothing was lost.
    """
    kind = windows.schema[id_col].dataType.simpleString()
    rows = windows.withColumnRenamed(id_col, "id").repartition("id").sortWithinPartitions("id", "window")
    return rows.mapInArrow(
        _digests, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ).withColumnRenamed("id", id_col)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    out: list[list] = []
    id_type = pa.int64()

    def typed(batches):
        nonlocal id_type
        for b in batches:
            id_type = b["id"].type
            yield b

    def finished() -> pa.RecordBatch:
        kinds = (id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    turns = loss = sha256()
    for key, new, (text, repeated, starts, lengths) in _conversations(typed(batches), ["text", "repeated", "loss_starts", "loss_lengths"]):
        if new:
            if out:
                out[-1][2], out[-1][4] = turns.hexdigest(), loss.hexdigest()
            if len(out) >= 10_000:
                yield finished()
            turns, loss = sha256(), sha256()
            out.append([key, 0, "", 0, "", 0])
        row = out[-1]
        for role, body in read_turns(text)[repeated:]:
            turns.update(f"{role}\n{body}\n".encode())
            row[1] += 1
        for start, length in zip(starts, lengths, strict=True):
            learned = unescape(text[start : start + length])
            loss.update(learned.encode())
            row[3] += len(learned)
        row[5] += len(text)
    if out:
        out[-1][2], out[-1][4] = turns.hexdigest(), loss.hexdigest()
        yield finished()
