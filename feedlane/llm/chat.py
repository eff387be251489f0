"""Chat formatting with typed content parts.

A conversation's turns become one training text.  Each turn is written as
``<|im_start|>role``, a line break, its content, ``<|im_end|>`` and a line
break.  A turn's content is a list of typed parts; a visitor writes text parts
with the template's control strings escaped, and replaces each image, audio or
document part by a placeholder in its place, recording the attachment's
reference and the number of tokens that the placeholder stands for.

Turns are formatted one row each, in order, with the position at which the row
begins in its conversation's text.  So a conversation of any length is never
held in memory: written one after the other, its rows are its text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: In texts every "<|" gets a backslash in between, and so does every "<" that
#: already has backslashes before its "|": one more each time, one less on reading.
_ESCAPE, _UNESCAPE = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(image|audio|document):(\d+)\|>")

PARTS = "array<struct<type:string,text:string,ref:string,units:long>>"
FORMATTED = (
    "conv_id long, turn long, role string, formatted string, start long, loss_start long, loss_end long,"
    "attachments array<struct<type:string,ref:string,position:long,tokens:long>>, attachment_tokens long"
)

#: Tokens that one unit of an attachment takes: an image tile, a second of sound, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}


def escape(text: str) -> str:
    return _ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1|", text)


class PartVisitor:
    """Flattens one turn's parts into text and a list of attachments."""

    def __init__(self, unit_tokens: dict[str, int]) -> None:
        self.unit_tokens, self.pieces, self.attachments, self.length = unit_tokens, [], [], 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit_text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def visit_attachment(self, part: dict) -> None:
        kind, units = part["type"], 1 if part["units"] is None or part["units"] != part["units"] else max(0, int(part["units"]))
        self.attachments.append({"type": kind, "ref": part["ref"], "position": self.length, "tokens": units * self.unit_tokens[kind]})
        self.write(f"<|{kind}:{len(self.attachments) - 1}|>")

    visit_image = visit_audio = visit_document = visit_attachment

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown content part: {part['type']!r}")


def format_turn(role: str, parts: list[dict], unit_tokens: dict[str, int]) -> tuple[str, int, int, list[dict]]:
    """The turn's text, where its content begins and ends in it, and its attachments."""
    visitor = PartVisitor(unit_tokens)
    for part in parts:
        visitor.visit(part)
    head = f"{START}{escape(role).replace(chr(10), ' ')}\n"
    for attachment in visitor.attachments:
        attachment["position"] += len(head)
    return f"{head}{''.join(visitor.pieces)}{END}\n", len(head), len(head) + visitor.length, visitor.attachments


def text_parts(text) -> F.Column:
    """A turn's content that is only a text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("units")))


def _in_order(turns: DataFrame, *also: str) -> DataFrame:
    """Each conversation in one partition, its turns in order; equal turn numbers are ordered by their content."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), *also)


def format_conversations(turns: DataFrame, unit_tokens: dict[str, int] | None = None) -> DataFrame:
    """Format turns ``(conv_id, turn, role, parts)``, ``parts`` being of type ``PARTS``: one row per turn.

    ``start`` is the position of ``formatted`` in the conversation's text;
    ``loss_start`` and ``loss_end`` bound, in that text, what an assistant's
    turn trains on (NULL in other turns).  Rows of a conversation follow
    ``turn`` (NULL last; ties by role and content).  A NULL role is empty, NULL
    parts or a NULL text are an empty text, rows with a NULL ``conv_id`` form a
    conversation of their own, and repeated rows are repeated turns.  Line
    breaks in a role become spaces.
    """
    tokens = {**UNIT_TOKENS, **(unit_tokens or {})}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, position = object(), 0
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                conv_id = None if pd.isna(row.conv_id) else int(row.conv_id)
                if conv_id != conversation:
                    conversation, position = conv_id, 0
                parts = [] if row.parts is None else [p if isinstance(p, dict) else p.asDict() for p in row.parts if p is not None]
                role = row.role or ""
                text, begin, end, attachments = format_turn(role, parts, tokens)
                for a in attachments:
                    a["position"] += position
                loss = (position + begin, position + end) if role == "assistant" else (None, None)
                out.append((conv_id, None if pd.isna(row.turn) else int(row.turn), role, text, position, *loss, attachments, sum(a["tokens"] for a in attachments)))
                position += len(text)
            frame = pd.DataFrame(out, columns=["conv_id", "turn", "role", "formatted", "start", "loss_start", "loss_end", "attachments", "attachment_tokens"])
            yield frame.astype({c: "Int64" for c in ("conv_id", "turn", "loss_start", "loss_end")})

    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("parts").cast(PARTS))
    return _in_order(turns, "role", F.transform("parts", lambda p: F.coalesce(p["text"], F.lit(""))), F.to_json("parts")).mapInPandas(run, FORMATTED)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Roles and contents (escapes undone, placeholders kept) read back from formatted text."""
    return [(unescape(role), unescape(content)) for role, content in _TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them: one row per conversation.

    ``turns_sha256`` covers role, line break, content and line break of every
    turn; ``loss_chars`` and ``loss_sha256`` cover the text under the loss
    mask, escapes undone; ``formatted_chars`` is the length of the formatted
    text.  Digests run along a conversation's rows, of which one batch is in
    memory at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, done = object(), None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                conv_id = None if pd.isna(row.conv_id) else int(row.conv_id)
                if conv_id != current or state is None:
                    if state is not None:
                        done.append(_digest(current, state))
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in parse_turns(row.formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{content}\n".encode())
                if not pd.isna(row.loss_start):
                    learnt = unescape(row.formatted[int(row.loss_start - row.start) : int(row.loss_end - row.start)])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(row.formatted)
            if done:
                yield _frame(done)
                done = []
        if state is not None:
            yield _frame([_digest(current, state)])

    def _digest(conv_id, state) -> tuple:
        return conv_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def _frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64"})

    rows = formatted.select("conv_id", "turn", "start", "formatted", "loss_start", "loss_end")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "start").mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
