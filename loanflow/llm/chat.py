"""Chat formatting: conversations as one marked-up text with a loss mask.

A turn's text may hold typed parts, written ``<image>ref</image>``,
``<audio>ref</audio>`` or ``<document>ref</document>``.  A visitor walks the
parts in order and writes each attachment as a placeholder; the references and
the number of tokens that each will expand to are kept beside the text.
Control strings inside a text are escaped, so reading the formatted text gives
back every turn exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Tokens that stand for one attachment once a model reads it.
EXPANDED_TOKENS = {"image": 256, "audio": 150, "document": 1024}
_PART = re.compile(r"<(image|audio|document)>([^<>]*)</\1>")
_HOLDER = re.compile(r"<\|(image|audio|document):(\d+)\|>")
_TURN = re.compile(r"<\|im_start\|>((?:[^\n\\]|\\.)*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


@dataclass
class Part:
    kind: str
    value: str


@dataclass
class Formatted:
    """A conversation's text, the spans under the loss mask, and its attachments in order."""

    text: str = ""
    loss: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[Part] = field(default_factory=list)

    @property
    def expanded_tokens(self) -> int:
        return sum(EXPANDED_TOKENS[a.kind] for a in self.attachments)


def parts_of(text: str) -> Iterator[Part]:
    """The text and attachment parts of a turn, in order."""
    at = 0
    for found in _PART.finditer(text):
        if found.start() > at:
            yield Part("text", text[at:found.start()])
        yield Part(found[1], found[2])
        at = found.end()
    if at < len(text):
        yield Part("text", text[at:])


def escape(text: str) -> str:
    """Breaks up ``<|`` so that no control string is left; ``unescape`` undoes it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


class Formatter:
    """Visits the parts of each turn and writes them to one conversation."""

    def __init__(self):
        self.out = Formatted()
        self._written: list[str] = []
        self._length = 0

    def _write(self, text: str) -> None:
        self._written.append(text)
        self._length += len(text)

    def visit(self, part: Part) -> None:
        getattr(self, f"visit_{part.kind}")(part)

    def visit_text(self, part: Part) -> None:
        self._write(escape(part.value))

    def _attach(self, part: Part) -> None:
        self._write(f"<|{part.kind}:{len(self.out.attachments)}|>")
        self.out.attachments.append(part)

    visit_image = visit_audio = visit_document = _attach

    def turn(self, role: str, text: str) -> None:
        self._write(f"{START}{escape(role).replace(chr(10), chr(92) + 'n')}\n")
        begin = self._length
        for part in parts_of(text):
            self.visit(part)
        if role == "assistant":
            self.out.loss.append((begin, self._length))
        self._write(f"{END}\n")

    def close(self) -> Formatted:
        self.out.text = "".join(self._written)
        return self.out


def read_text(text: str, attachments: list[Part]) -> str:
    """A formatted stretch as it was written: attachments back in place, escapes undone."""
    pieces, at = [], 0
    for found in _HOLDER.finditer(text):
        part = attachments[int(found[2])]
        pieces += [unescape(text[at:found.start()]), f"<{part.kind}>{part.value}</{part.kind}>"]
        at = found.end()
    return "".join([*pieces, unescape(text[at:])])


def read_turns(chat: Formatted) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn, from the formatted text alone."""
    return [(unescape(m[1]), read_text(m[2], chat.attachments)) for m in _TURN.finditer(chat.text)]


def format_turns(turns: list[tuple[str, str]]) -> Formatted:
    formatter = Formatter()
    for role, text in turns:
        formatter.turn(role, text)
    return formatter.close()


FORMATTED = ("conv_id long, formatted string, loss array<struct<begin: long, end: long>>, "
             "attachments array<struct<kind: string, ref: string, tokens: long>>")


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow their number, null first; rows with equal numbers follow role,
    then text.  Null roles and texts are empty.  Loss spans cover the assistant
    texts, in code points of ``formatted``.  Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in frame.turns]
            yield pd.DataFrame({
                "conv_id": frame.conv_id, "formatted": [m.text for m in made],
                "loss": [[{"begin": a, "end": b} for a, b in m.loss] for m in made],
                "attachments": [[{"kind": a.kind, "ref": a.value, "tokens": EXPANDED_TOKENS[a.kind]}
                                 for a in m.attachments] for m in made]})
    return chats.mapInPandas(run, FORMATTED)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from them."""
    def digest(texts: list[str]) -> str:
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples():
                chat = Formatted(row.formatted, [(s["begin"], s["end"]) for s in row.loss],
                                 [Part(a["kind"], a["ref"]) for a in row.attachments])
                turns = read_turns(chat)
                loss = [read_text(chat.text[a:b], chat.attachments) for a, b in chat.loss]
                out.append((row.conv_id, len(turns), digest([f"{r}\n{t}\n" for r, t in turns]), sum(map(len, loss)),
                            digest(loss), len(chat.text), len(chat.attachments), chat.expanded_tokens))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars", "n_attachments", "expanded_tokens"])
    return format_conversations(rows).mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, n_attachments long, expanded_tokens long")
