"""Format conversations as text that parses back to exactly the same turns.

A turn is written as

    <|im_start|>role
    text<|im_end|>

and a conversation is its turns one after the other.  A role or text may itself
hold the marks.  Each turn is therefore parsed right after it is written, and
escaped if something else comes back: every mark in it gets a backslash after
its ``<``, and so does every string that would read as an escaped mark.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.texts import map_blocks

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_MARK = re.compile(r"<(?=\\*\|im_(?:start|end)\|>)")
_ESCAPED_MARK = re.compile(r"<\\(?=\\*\|im_(?:start|end)\|>)")


def _escape(text: str) -> str:
    return _MARK.sub(r"<\\", text)


def _unescape(text: str) -> str:
    return _ESCAPED_MARK.sub("<", text) if "<\\" in text else text


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation; ValueError if it isn't one."""
    turns, at = [], 0
    while at < len(formatted):
        line, end = formatted.find("\n", at), formatted.find(CLOSE + "\n", at)
        if not formatted.startswith(OPEN, at) or not 0 <= line < end:
            raise ValueError(f"no turn at character {at}")
        role, text = formatted[at + len(OPEN):line], formatted[line + 1:end]
        if any(mark in part for mark in (OPEN, CLOSE) for part in (role, text)):
            raise ValueError(f"a mark within the turn at character {at}")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescape(role))
        turns.append((role, _unescape(text)))
        at = end + len(CLOSE) + 1
    return turns


def render(role: str, text: str) -> str:
    """One turn as text, escaped only if it doesn't come back as it is."""
    plain = f"{OPEN}{role}\n{text}{CLOSE}\n"
    try:
        if parse(plain) == [(role, text)]:
            return plain
    except ValueError:
        pass
    role_ = _escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    escaped = f"{OPEN}{role_}\n{_escape(text)}{CLOSE}\n"
    if parse(escaped) != [(role, text)]:
        raise ValueError(f"a turn of role {role!r} doesn't come back from its text")
    return escaped


def _render_block(trained_role: str):
    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(role or "", text or "") for role, text in zip(*(block.column(c).to_pylist() for c in ("role", "text")))]
        out = [render(*row) for row in rows]
        starts = [t.index("\n") + 1 if role == trained_role else None for (role, _), t in zip(rows, out)]
        ends = [None if a is None else len(t) - len(CLOSE) - 1 for a, t in zip(starts, out)]
        return pa.record_batch({"conv_id": block.column("conv_id"), "turn": block.column("turn"),
                                "formatted": pa.array(out, pa.string()), "loss_start": pa.array(starts, pa.int64()),
                                "loss_end": pa.array(ends, pa.int64())})
    return run


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """The formatted text of each turn of ``conversations`` (``conv_id``,
    ``turn``, ``role``, ``text``); a conversation's text is that of its turns in
    order.  ``loss_start`` and ``loss_end`` bound the characters to train on,
    null for turns of other roles.

    Null roles and texts count as empty.  Repeated rows stay.
    """
    c = conversations.select("conv_id", "turn", "role", "text")
    kinds = {name: c.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return map_blocks(c, _render_block(trained_role),
                      f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, loss_start long, loss_end long")


def _digests(batches):
    """One row per conversation of rows that come sorted; holds one turn at a time."""
    current, state = object(), None

    def row():
        n, turns, loss_chars, loss, chars = state
        return {"conv_id": current, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    for batch in batches:
        done = []
        for conv_id, text, start, end in zip(*(batch.column(c).to_pylist() for c in
                                               ("conv_id", "formatted", "loss_start", "loss_end"))):
            if state is None or conv_id != current:
                if state:
                    done.append(row())
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in parse(text):
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
            if start is not None:
                answer = _unescape(text[start:end])
                state[2] += len(answer)
                state[3].update(answer.encode())
            state[4] += len(text)
        if done:
            yield pa.RecordBatch.from_pylist(done, _DIGESTS)
    if state:
        yield pa.RecordBatch.from_pylist([row()], _DIGESTS)


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation holds when read back: turns, their
    digest, the characters under the loss mask and theirs, and the length.

    A digest needs a conversation's turns in order, so they stream through one
    task, sorted on disk.  Turns with equal numbers are taken in order of their
    text; rows without ``conv_id`` make up one conversation.
    """
    turns = format_turns(conversations.withColumn("conv_id", F.col("conv_id").cast("long")))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))
