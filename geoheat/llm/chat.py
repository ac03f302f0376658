r"""Chat turns as marked-up text that can be parsed back exactly.

A turn is written as ``<|role|>text<|end|>``, the role in the first mark. A
deterministic parser reads the marks. Each rendered turn is parsed again and
compared with its source; where they differ, the text holds something that
reads as a mark (or as an escaped mark), and one more level of escapes is put
in until the parser returns the source. An escape is a backslash inside the
opening of a mark: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_END = "<|end|>"
_TURN = re.compile(r"<\|((?:[^|\\]|\\.)*)\|>(.*?)<\|end\|>", re.DOTALL)
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED_OPENING = re.compile(r"<\\(\\*)\|")
_ROLE_SPECIAL = re.compile(r"([|\\])")
_ROLE_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def parse(rendered: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered text. Raises ValueError if it isn't made of whole turns."""
    turns, at = [], 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((_ROLE_ESCAPE.sub(r"\1", turn[1]), _ESCAPED_OPENING.sub(r"<\1|", turn[2])))
        at = turn.end()
    return turns


def _reads_back(rendered: str, role: str, text: str) -> bool:
    try:
        return parse(rendered) == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn, escaped only if its text would not come back from the parser as it is."""
    mark, body = "<|" + _ROLE_SPECIAL.sub(r"\\\1", role) + "|>", text
    while not _reads_back(rendered := mark + body + _END, role, text):
        if body is not text:
            raise ValueError("an escaped turn does not read back")
        body = _OPENING.sub(r"<\\\1|", text)
    return rendered


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``rendered`` to ``conv_id, turn, role, text``; a conversation's text is its turns' in order, joined by nothing.

    Null roles and texts are empty. Turns are rendered one by one, so a very
    long conversation is never held as a whole.
    """

    @F.pandas_udf("string")
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([render(r, t) for r, t in zip(roles, texts)], dtype=object)

    return turns.select("conv_id", "turn", "role", "text").withColumn(
        "rendered", rendered(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))


class _Digest:
    """What is read back from one conversation, turn by turn."""

    def __init__(self, conv_id, loss_role: str):
        self.conv_id, self.loss_role = conv_id, loss_role
        self.turns = self.loss_chars = self.formatted = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str) -> None:
        self.formatted += len(rendered)
        for role, text in parse(rendered):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if role == self.loss_role:
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted


_SUMMARY = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def _read_back(frames: Iterator[pd.DataFrame], loss_role: str) -> Iterator[pd.DataFrame]:
    """Digests of conversations whose turns come in order, across batches."""
    current, started = None, False
    for frame in frames:
        done = []
        for conv_id, rendered in zip(frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None), frame["rendered"]):
            if not started or conv_id != current.conv_id:
                if started:
                    done.append(current.row())
                current, started = _Digest(conv_id, loss_role), True
            current.add(rendered)
        if done:
            yield pd.DataFrame(done, columns=_SUMMARY)
    if started:
        yield pd.DataFrame([current.row()], columns=_SUMMARY)


def read_back(formatted: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Parse rendered conversations and sum up each: turns, digest, and the text under the loss mask.

    The loss mask covers the text of each ``loss_role`` turn, without marks and
    escapes. Turns with equal numbers are taken in order of their rendered
    text, repeated rows each; turns without a conversation id form one
    conversation. Sorted turns stream through a task, so its memory does not
    grow with a conversation.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return (
        formatted.select("conv_id", "turn", "rendered").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
        .mapInPandas(partial(_read_back, loss_role=loss_role),
                     f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all turns and return what a parser reads back, one row per conversation."""
    return read_back(format_turns(turns))
