"""Web pages as compressed WARC archives, written and read by Spark.

An archive is a run of Zstandard frames.  The first is skippable and carries the
dictionary that all others were compressed with; each other frame holds one record.
Pages whose payload another record already holds are written as revisits of it.
Archives are plain files in any folder that Spark reaches, each of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.llm.rows import at_most
from cradle.session import broadcast_if_small, read_table, work_path, write_table

ARCHIVE_BYTES = 32 << 20  # an archive is closed once it holds so many bytes
LEAST_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
# The dictionary learns from about so many pages of at most so many bytes; longer ones gain little from it.
SAMPLED_PAGES, SAMPLED_BYTES = 1_000, 20_000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SKIPPABLE = 0x184D2A50  # and the 15 values after it
_DICTIONARY = 0x184D2A5D
_FRAME = b"\x28\xb5\x2f\xfd"
# Spark's text writer ends every value with a separator; an empty skippable frame is one that readers pass over.
_SEPARATOR = (_SKIPPABLE.to_bytes(4, "little") + bytes(4)).decode()
_BREAK = b"\r\n\r\n"
_RECORD = ("archive string, position bigint, record_id string, record_type string, refers_to string, uri string, date string, "
           "payload_bytes bigint, payload_digest string, fault string, payload binary")


def _urn(page_id: str | None) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def _page_of(urn: str | None) -> str | None:
    """Page id inside a record's address; None where there is none."""
    return unquote(urn.strip("<>").removeprefix("urn:page:")) or None if urn else None


def encode_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record with an HTTP response; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _BREAK
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        # Line breaks and blanks in an address would end or split the field.
        "WARC-Target-URI": None if url is None else "".join(quote(c) if c <= " " or c == "\x7f" else c for c in url),
        "WARC-Refers-To": None if refers_to is None else _urn(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)])
    return head.encode() + _BREAK + block + _BREAK


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    """First line and the named fields of a header; names count in lower case."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def decode_record(record: bytes) -> dict:
    """Fields of a record, with ``fault`` naming the first check that it fails (None if none)."""
    head, found, rest = record.partition(_BREAK)
    version, fields = _fields(head)
    length = fields.get("content-length", "")
    needed = {"warc-type", "warc-record-id", "warc-date"} - fields.keys()
    row = {"record_id": _page_of(fields.get("warc-record-id")), "record_type": fields.get("warc-type"), "refers_to": _page_of(fields.get("warc-refers-to")),
           "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if not found or not version.startswith("WARC/"):
        return row | {"fault": "no WARC header"}
    if needed:
        return row | {"fault": f"no {min(needed)}"}
    if not (length.isascii() and length.isdigit()) or len(rest) != int(length) + len(_BREAK) or not rest.endswith(_BREAK):
        return row | {"fault": "length"}
    block = rest[:-len(_BREAK)]
    if not fields.get("content-type", "").startswith("application/http"):
        return row | {"payload": block, "payload_bytes": len(block), "fault": None}
    http, found, payload = block.partition(_BREAK)
    size = _fields(http)[1].get("content-length", str(len(payload)))
    row |= {"payload": payload, "payload_bytes": int(size) if size.isascii() and size.isdigit() else None}
    if not found or row["payload_bytes"] is None:
        return row | {"fault": "no HTTP header"}
    if row["record_type"] == "revisit":
        return row | {"payload": None, "fault": None if row["refers_to"] else "revisit of nothing"}
    if row["payload_bytes"] != len(payload):
        return row | {"fault": "payload length"}
    wrong = row["payload_digest"] and row["payload_digest"] != hashlib.sha1(payload).hexdigest()
    return row | {"fault": "payload digest" if wrong else None}


def frame_end(data: memoryview, at: int) -> int:
    """End of the frame that begins at ``at``, from the sizes that it states; nothing is decoded."""
    head = bytes(data[at:at + 18])
    if int.from_bytes(head[:4], "little") >> 4 == _SKIPPABLE >> 4 and len(head) >= 8:
        end = at + 8 + int.from_bytes(head[4:8], "little")
    else:
        end, last = at + zstandard.frame_header_size(head), False
        while not last and end + 3 <= len(data):
            block = int.from_bytes(data[end:end + 3], "little")
            last, repeated, size = block & 1, block >> 1 & 3 == 1, block >> 3
            end += 3 + (1 if repeated else size)
        end += 4 * zstandard.get_frame_parameters(head).has_checksum if last else len(data)
    if end > len(data):
        raise zstandard.ZstdError("frame is cut off")
    return end


def decode_archive(data: bytes) -> Iterator[tuple[int, dict]]:
    """Position and fields of every record of an archive, one frame after the other.

    A frame that is cut off or no frame at all ends the archive with a row that says so;
    one whose content is damaged is reported, and the next is read.
    """
    view, at, reader = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        try:
            end = frame_end(view, at)
        except zstandard.ZstdError as error:
            yield at, {"fault": str(error)}
            return
        magic = int.from_bytes(view[at:at + 4], "little")
        if at == 0 and magic == _DICTIONARY:
            dictionary = bytes(view[8:end])
            if dictionary.startswith(_FRAME):  # the dictionary may be compressed itself
                dictionary = reader.decompressobj().decompress(dictionary)
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        elif magic >> 4 != _SKIPPABLE >> 4:
            try:
                yield at, decode_record(reader.decompressobj().decompress(view[at:end]))
            except zstandard.ZstdError as error:
                yield at, {"fault": str(error)}
        at = end


def _train(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample; empty where there is too little to learn from."""
    short = pages.where(F.octet_length("html").between(1, SAMPLED_BYTES)).select("page_id", "url", "html")
    rows = [(r.url, r.html.encode()) for r in at_most(short, SAMPLED_PAGES, "page_id", "url").select("url", "html").collect()]
    samples = [encode_record("0", url, html, hashlib.sha1(html).hexdigest(), None, "2000-01-01T00:00:00Z") for url, html in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) > 10 else b""
    except zstandard.ZstdError:  # the samples have too little in common
        return b""


def _archiver(dictionary: bytes, date: str, archive_bytes: int) -> Callable:
    first = _DICTIONARY.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary if dictionary else b""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        writer = zstandard.ZstdCompressor(write_checksum=True, **shared)
        frames, size = [first], 0
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
                frame = writer.compress(encode_record(page_id.as_py(), url.as_py(), html.as_py(), digest.as_py(), refers_to.as_py(), date))
                frames.append(frame)
                size += len(frame)
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["archive"])
                    frames, size = [first], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["archive"])
    return pack


def write_archives(pages: DataFrame, path: str, date: datetime | None = None, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` the one with the
    largest page_id is written whole (each of them, if several share that id), the others
    as revisits.  Where none of them has an id all are written whole.  A missing html is
    an empty payload, a missing url leaves its field out.  An empty table makes no records.
    """
    dictionary = _train(pages)
    body = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", body.alias("html"), F.sha1(body).alias("digest"))
    long = pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    # Written first, so that a join by shuffle can split a payload that very many pages share.
    copied = write_table(long.where("n > 1 and original is not null").drop("n"), work_path(pages.sparkSession, "warc-copies"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).cast("string")
    linked = pages.join(broadcast_if_small(copied, 500_000), "digest", "left")
    rows = linked.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", "digest", refers_to.alias("refers_to"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = rows.mapInArrow(_archiver(dictionary, stamp, archive_bytes), "archive binary")
    # The text writer stores the bytes as they are; one value a file makes every archive a file.
    archives.select(F.col("archive").cast("string")).write.option("lineSep", _SEPARATOR).option("maxRecordsPerFile", 1).text(path)


def _unpacker(payloads: bool) -> Callable:
    fields = [f.split() for f in _RECORD.split(", ")]
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(name) for r in rows], kinds[kind]) for name, kind in fields], [name for name, _ in fields])

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for position, row in decode_archive(content.as_py()):
                    size += len(row.get("payload") or b"")
                    rows.append(row | {"archive": path.as_py(), "position": position} | ({} if payloads else {"payload": None}))
                    if len(rows) == 5_000 or payloads and size > ARCHIVE_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)
    return unpack


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for every record of the archives in folder ``path``.

    ``archive`` and ``position`` (bytes) say where it lies; ``record_id`` and ``refers_to``
    are page ids, ``payload_bytes`` and ``payload_digest`` describe the full payload, for a
    revisit too.  ``payload`` is NULL for revisits, and for all without ``payloads``.
    ``fault`` is NULL for a sound record and else names what is wrong with it.
    """
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_unpacker(payloads), _RECORD)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and list the records as they are read back."""
    path = work_path(spark, "warc", data_dir)
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path, payloads=False)
    return records.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("bigint").alias("refers_to"), "uri", "fault")
