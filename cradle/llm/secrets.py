"""Secrets in texts, also where they are wrapped in encodings.

A worklist starts with the text itself.  Every layer is scanned, and each encoded part
found in it (URL escapes, Unicode escapes, base64, gzip or zlib data) is decoded into a
new layer, until nothing new appears.  A layer seen before at the same place is not
taken again, which ends cycles.  Each layer remembers which part of the original text it came from, so
that every finding is reported as a span of that text.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.session import read_table

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_NAMES = ("password", "passwd", "secret", "token", "key")

_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
_CODES = {"%": re.compile(r"([0-9A-Fa-f]{2})"), "\\": re.compile(r"(?:u(?=[0-9A-Fa-f]{4})|x)([0-9A-Fa-f]{4}|[0-9A-Fa-f]{2})")}
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Base64 over several lines: a long run at the end of a line, then runs that begin the next lines.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)++")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
# Compressed data in URL escapes, where letters, digits and some signs stand for themselves.
_URL_COMPRESSED = re.compile(r"(?:%1[Ff]%8[Bb]|(?:x|%78)%(?:01|5[Ee]|9[Cc]|[Dd][Aa]))(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~/!*'()+-])*")
# Compressed data in base64 after a sign that could belong to it.
_COMPRESSED_BASE64 = re.compile(r"(?<=[-+/_])(?:H4sI|e[AFJN])")
_SIGN = re.compile(r"[-+/_]")
# What may hold a secret in data that are no text; the shortest has 14 letters.
_STRETCH = re.compile(rb"[\t\r\n\x20-\x7E]{14,}")
# Inflated data are scanned in pieces of this size, each with the end of the one before.
PIECE, OVERLAP = 4 << 20, 64 << 10
_COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
Span = tuple[int, int, str]


def scan(text: str) -> list[Span]:
    """Spans (start, end, kind) of secrets written plainly in ``text``."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return found


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _inflated(data: bytes) -> Iterator[bytes]:
    """Pieces of compressed data as they were before; none where data are not compressed.

    Damaged data give what comes before the damage.
    """
    stream, before = zlib.decompressobj(47), b""
    try:
        while data[:2] in _COMPRESSED or before:
            piece = stream.decompress(data, PIECE)
            if not piece:
                return
            yield before + piece
            before, data = piece[-OVERLAP:], stream.unconsumed_tail
    except zlib.error:
        return


def _readable(data: bytes) -> str | None:
    """Decoded bytes as text."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if all(c.isprintable() or c in "\t\r\n" for c in text) else None


def _texts(data: bytes, opened: frozenset[bytes] = frozenset()) -> Iterator[str]:
    """Texts held by decoded bytes: inflated where they are compressed, and readable stretches of other data.

    Data packed several times are opened each time, unless they hold themselves.
    """
    known, packed = _digest(data) if data[:2] in _COMPRESSED else b"", False
    if known and known not in opened:
        for piece in _inflated(data):
            packed = True
            yield from _texts(piece, opened | {known})
    if not packed and (text := _readable(data) or "\0".join(s.decode() for s in _STRETCH.findall(data))):
        yield text


def _bytes_of_base64(part: str) -> bytes:
    part = part.rstrip("=").replace("-", "+").replace("_", "/")
    part = part[:len(part) - (len(part) % 4 == 1)]  # one letter alone stands for no byte
    try:
        return base64.b64decode(part + "=" * (-len(part) % 4))
    except (binascii.Error, ValueError):
        return b""


def _from_base64(part: str) -> Iterator[str]:
    """Texts that ``part`` holds, from its first letter or from after a sign in it.

    A path or a name may stand right before the data.  Four letters make three bytes, so
    four ways to begin cover every start; only compressed data must begin in their place.
    """
    for shift in range(4 if _SIGN.search(part) else 1):
        yield from _texts(_bytes_of_base64(part[shift:]))
    for start in _COMPRESSED_BASE64.finditer(part):
        if next(_inflated(_bytes_of_base64(part[start.start():start.start() + 256])), None):
            yield from _texts(_bytes_of_base64(part[start.start():]))


def _from_compressed_url(part: str) -> Iterator[str]:
    for way in {part.replace("+", " "), part}:  # forms write a space as a plus sign
        for piece in _inflated(unquote_to_bytes(way)):
            yield from _texts(piece)


def _followed(text: str, at: int) -> tuple[int, bool, int]:
    """What the escape at ``at`` stands for in the end, whether that is a byte, and where it ends.

    An escape may stand for the sign that begins another one, and so on.
    """
    sign, value, is_byte, at = text[at], 0, False, at + 1
    while sign in _CODES and (code := _CODES[sign].match(text, at)):
        value, is_byte, at = int(code[1], 16), sign == "%", code.end()
        sign = chr(value)
    return value, is_byte, at


class Layer:
    """A decoded text made of pieces, each from a span of the original text.

    A piece copied letter by letter maps each letter to its own place; any other
    piece maps to its whole span.
    """

    def __init__(self, pieces: list[tuple[str, int, int, bool]]):
        self.text = "".join(p[0] for p in pieces)
        self.pieces, self.begins, at = pieces, [], 0
        for piece in pieces:
            self.begins.append(at)
            at += len(piece[0])

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Span of the original text that letters ``start`` to ``end`` came from."""
        first, last = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        _, low, _, exact = self.pieces[first]
        _, base, high, last_exact = self.pieces[last]
        return low + (start - self.begins[first] if exact else 0), base + end - self.begins[last] if last_exact else high

    def cut(self, start: int, end: int) -> list[tuple[str, int, int, bool]]:
        """The pieces of this layer between two letters."""
        out = []
        for i in range(bisect_right(self.begins, start) - 1, len(self.pieces)):
            text, low, high, exact = self.pieces[i]
            a, b = max(start - self.begins[i], 0), min(end - self.begins[i], len(text))
            if self.begins[i] >= end:
                break
            if a < b:
                out.append((text[a:b], low + a, low + b, True) if exact else (text[a:b], low, high, False))
        return out

    def unescaped(self) -> Layer | None:
        """This layer with every URL and Unicode escape decoded in place; None where it has none."""
        pieces, at, begin, decoder = [], 0, 0, codecs.getincrementaldecoder("utf-8")("replace")

        def finish(end: int) -> None:
            if rest := decoder.decode(b"", True):
                pieces.append((rest, *self.source(begin, end), False))

        while m := _ESCAPE.search(self.text, at):
            value, is_byte, end = _followed(self.text, m.start())
            if m.start() > at or not is_byte:
                finish(at)
            pieces += self.cut(at, m.start()) if m.start() > at else []
            if not is_byte:
                pieces.append((chr(value), *self.source(m.start(), end), False))
            else:
                begin = begin if decoder.getstate()[0] else m.start()
                if plain := decoder.decode(bytes([value])):
                    pieces.append((plain, *self.source(begin, end), False))
            at = end
        finish(at)
        return Layer(pieces + self.cut(at, len(self.text))) if pieces else None


def _from_lines(layer: Layer, lines: list[tuple[int, int]], binary: bool) -> Iterator[Layer]:
    """Base64 that goes on over ``lines`` of ``layer``; plain text keeps its line.

    Data that are neither text nor compressed count only where ``binary`` is set.
    """
    data = _bytes_of_base64("".join(layer.text[a:b] for a, b in lines))
    if not _readable(data):
        if binary or next(_inflated(data), None):
            for text in _texts(data):
                yield Layer([(text, *layer.source(lines[0][0], lines[-1][1]), False)])
        return
    pieces, decoder, letters, at = [], codecs.getincrementaldecoder("utf-8")(), 0, 0
    for a, b in lines:
        letters += b - a
        pieces.append((decoder.decode(data[at:letters * 3 // 4]), *layer.source(a, b), False))
        at = letters * 3 // 4
    yield Layer(pieces)


def _unwrapped(layer: Layer) -> Iterator[Layer]:
    """Layers decoded from base64 that is wrapped over lines.

    Wrapped lines are equally long, but for the last, and the first where other text
    precedes it.  A word on the line before or after may look like a part of the data, so
    the lines are also tried without the first and the last.
    """
    for run in _WRAPPED.finditer(layer.text):
        lines = [m.span() for m in _LINE.finditer(layer.text, *run.span())]
        sizes = [b - a for a, b in lines]
        first = 0
        while first + 1 < len(lines):
            last, width = first + 1, max(sizes[first:first + 2])
            while last + 1 < len(lines) and sizes[last] == width >= sizes[last + 1]:
                last += 1
            choices = [(a, b) for a, b in ((first, last + 1), (first + 1, last + 1), (first, last), (first + 1, last)) if b - a > 1]
            for a, b, binary in [*((*c, False) for c in choices), *((*c, True) for c in choices)]:
                found = _from_lines(layer, lines[a:b], binary)
                if new := next(found, None):
                    yield new
                    yield from found
                    last = b
                    break
            first = last


def _decoded(layer: Layer) -> Iterator[Layer]:
    """All layers that one step of decoding finds in ``layer``, one at a time."""
    if "%" in layer.text or "\\" in layer.text:
        if new := layer.unescaped():
            yield new
    if "%" in layer.text:
        for m in _URL_COMPRESSED.finditer(layer.text):
            for text in _from_compressed_url(m[0]):
                yield Layer([(text, *layer.source(*m.span()), False)])
    for m in _BASE64.finditer(layer.text):
        for text in _from_base64(m[0]):
            yield Layer([(text, *layer.source(*m.span()), False)])
    yield from _unwrapped(layer)


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Spans of plain secrets, and of those that only decoding brings to light."""
    text = text or ""
    plain, hidden, seen = scan(text), set(), set()
    work = [_decoded(Layer([(text, 0, len(text), True)]))]
    while work:
        new = next(work[-1], None)
        if new is None:
            work.pop()
            continue
        known = _digest(new.text.encode("utf-8", "surrogatepass")), new.source(0, len(new.text))
        if known not in seen:
            seen.add(known)
            hidden.update((*new.source(a, b), kind) for a, b, kind in scan(new.text))
            work.append(_decoded(new))
    # A secret cut off at the end of a line is also found whole, from the same place on.
    longest = {(a, kind): b for a, b, kind in sorted(hidden)}
    return plain, sorted({(a, b, kind) for (a, kind), b in longest.items()} - set(plain))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


_SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_hidden bigint"


def _scan_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            plain, hidden = find_secrets(text.as_py())
            counts = [sum(s[2] == kind for s in plain) for kind in KINDS]
            rows.append((*counts, hashlib.sha256(_joined(plain).encode()).hexdigest(), _joined(plain + hidden), len(hidden)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()])] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Scan every whole text of ``docs`` (``doc_id``, ``text``).

    Returns a row per input row: counts of plain secrets by kind, ``base_sha256`` (hash
    of their ``kind:start:end`` list), ``spans`` (plain and hidden ones, in code points,
    end exclusive) and ``n_hidden``.  NULL counts as an empty text.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_scan_rows, _SCHEMA)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
