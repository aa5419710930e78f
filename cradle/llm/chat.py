"""Chat turns as training text, with a mask of what the model should learn.

A turn's content is a list of typed parts.  A visitor flattens them in order: text is
escaped and written out, an image, sound or document becomes a placeholder, with its
reference and the number of tokens it will expand to recorded beside the text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
ASK, ASKED = "[INST] ", " [/INST]"
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
PATCH_PIXELS, AUDIO_TOKENS_PER_SECOND, TOKENS_PER_PAGE, BYTES_PER_TOKEN = 28, 25, 800, 4
LEARNED_ROLE, ASKING_ROLE = "assistant", "user"

# A control string in a text gets a backslash after its first character, and one more
# where it has some already, so that unescaping takes away exactly one.
_CONTROLS = r"/?s>|image>|audio>|document>"
_ESCAPE = re.compile(rf"<(\\*)({_CONTROLS})|\[(\\*)(/?INST\])")
_UNESCAPE = re.compile(rf"<\\(\\*)({_CONTROLS})|\[\\(\\*)(/?INST\])")
_LINE_MARK = re.compile(r"\\(.)")
_TURN = re.compile(r"<s>(.*?)\n(.*)</s>", re.DOTALL)

# Columns of a part, where ``content`` is given; those that its kind does not use may be missing.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
_TURNS = "conv_id bigint, turn bigint, formatted string, loss_start bigint, loss_end bigint, attachments array<string>, tokens bigint"
_DIGEST = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda m: f"<\\{m[1]}{m[2]}" if m[2] else f"[\\{m[3]}{m[4]}", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: f"<{m[1]}{m[2]}" if m[2] else f"[{m[3]}{m[4]}", text)


def _on_one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


class Flattener:
    """Visits the parts of one turn and gathers its text, attachments and token count."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.open: list[str] = []  # texts in a row are escaped together, as a mark may begin in one and end in the next
        self.attachments: list[str] = []
        self.tokens = 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part.get('kind') or 'text'}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.open.append(part.get("text") or "")

    def close_text(self) -> None:
        text = escape("".join(self.open))
        self.text.append(text)
        self.open = []
        self.tokens += math.ceil(len(text.encode(errors="replace")) / BYTES_PER_TOKEN)

    def visit_image(self, part: dict) -> None:
        patches = [math.ceil((part.get(side) or PATCH_PIXELS) / PATCH_PIXELS) for side in ("width", "height")]
        self._attach(part, patches[0] * patches[1])

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("seconds") or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 1) * TOKENS_PER_PAGE)

    def _attach(self, part: dict, tokens: int) -> None:
        self.close_text()
        self.text.append(PLACEHOLDERS[part["kind"]])
        self.attachments.append(part.get("ref") or "")
        self.tokens += tokens


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[str], int]:
    """Formatted turn, start and end of what is learned in it, attachments and tokens."""
    flat = Flattener()
    for part in parts or []:
        flat.visit(part)
    flat.close_text()
    body = "".join(flat.text)
    before, after = (ASK, ASKED) if role == ASKING_ROLE else ("", "")
    head = f"{BEGIN}{_on_one_line(escape(role or ''))}\n{before}"
    start = len(head)
    end = start + len(body) if role == LEARNED_ROLE else start
    return f"{head}{body}{after}{END}", start, end, flat.attachments, flat.tokens


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, body = _TURN.fullmatch(formatted).groups()
    if role == ASKING_ROLE:
        body = body[len(ASK):-len(ASKED)]
    return unescape(_LINE_MARK.sub(lambda m: "\n" if m[1] == "n" else m[1], role)), unescape(body)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _TURNS.split(", ")]
    for batch in batches:
        contents = batch.column("content") if "content" in batch.schema.names else [None] * len(batch)
        rows = []
        for role, text, content in zip(batch.column("role"), batch.column("text"), contents):
            parts = content.as_py() if content is not None else None
            rows.append(format_turn(role.as_py(), [{"text": text.as_py()}] if parts is None else parts))
        types = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64())
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *columns], names)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every turn of ``turns`` (``conv_id, turn, role, text``, perhaps ``content``).

    ``content`` is an array of :data:`PART`; where it is missing the turn is its plain
    ``text``.  Returns a row per turn: ``conv_id``, ``turn``, ``formatted`` (a
    conversation is its turns in order, joined without anything between),
    ``loss_start`` and ``loss_end`` (code points of the part to learn, empty unless the
    assistant speaks), ``attachments`` and ``tokens``.  Missing texts count as empty, a
    missing role as an empty one; a line break in a role stands as ``\\n``.
    """
    ids = [F.col(c).cast("bigint").alias(c) for c in ("conv_id", "turn")]
    more = ["content"] if "content" in turns.columns else []
    return turns.select(*ids, "role", "text", *more).mapInArrow(_format, _TURNS)


class _Summary:
    """Running digests of one conversation, so that no conversation is held whole."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.learned, self.length = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        role, text = read_turn(formatted)
        learned = unescape(formatted[start:end])
        self.all.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        self.turns, self.learned, self.length = self.turns + 1, self.learned + len(learned), self.length + len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.length


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _DIGEST.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    now = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    done.append(now.row())
                now = _Summary(conv_id)
            now.add(*turn)
        if done:
            yield batch_of(done)
    if now is not None:
        yield batch_of([now.row()])


def summarize_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, each
    followed by a line break), ``loss_chars`` and ``loss_sha256`` (the learned text) and
    ``formatted_chars``.  Turns of equal number are taken in the order of their text.
    The turns of a conversation pass through one task as a sorted stream.
    """
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(_summarize, _DIGEST)
