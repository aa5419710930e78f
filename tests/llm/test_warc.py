"""Archives are read back as they were written, and damage is named."""

import hashlib
from collections import Counter
from datetime import datetime, timezone

import pytest
import zstandard

from cradle.llm.warc import decode_archive, encode_record, read_archives, write_archives

PAGES = "page_id long, url string, html string, digest string, original long, archive string"


def made_up_pages():
    page = "<html><body>{}</body></html>"
    rows = [(i, f"https://site{i % 3}.example/{i}", page.format(f"text {i} " * (i * 7 % 300))) for i in range(120)]
    rows += [(i, "http://a.example/ b\r\nWARC-Type: x", page.format("same ü " * 400)) for i in (7000, 300, 200)]
    rows += [(400 + i, None, "short copy") for i in range(3)] + [(500, "http://b.example/", None), (501, "", "")]
    rows += [(None, "http://c.example/", page.format("same ü " * 400)), (600, "u", page.format("twice " * 300)), (600, "u", page.format("twice " * 300))]
    rows += [(None, "v", page.format("nobody " * 300)), (None, "w", page.format("nobody " * 300)), (700, "x", "a\r\n\r\nb" * 200_000)]
    return [(*row, "d", 1, "e") for row in rows]


def expected(pages):
    bodies = [(p[2] or "").encode() for p in pages]
    largest = {}
    for (page_id, *_), body in zip(pages, bodies):
        if page_id is not None and len(body) >= 1000:
            largest[body] = max(page_id, largest.get(body, page_id))
    rows = []
    for (page_id, *_), body in zip(pages, bodies):
        of = largest.get(body)
        of = None if of == page_id else of
        digest = hashlib.sha1(body).hexdigest()
        rows.append((str(page_id) if page_id is not None else None, len(body), digest, "response" if of is None else "revisit", str(of) if of is not None else None, body if of is None else None))
    return rows


@pytest.mark.parametrize("archive_bytes", [1 << 25, 2_000])
def test_round_trip(spark, scratch_dir, archive_bytes):
    pages = made_up_pages()
    write_archives(spark.createDataFrame(pages, PAGES).repartition(3), f"{scratch_dir}/archives", archive_bytes=archive_bytes)
    records = read_archives(spark, f"{scratch_dir}/archives").collect()
    got = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in records]
    assert Counter((*row[:5], row[5] or None) for row in got) == Counter((*row[:5], row[5] or None) for row in expected(pages))
    assert {r.fault for r in records} == {None}
    assert (len({r.archive for r in records}) > 3) == (archive_bytes < 10_000)  # three tasks write them


def test_empty_table(spark, scratch_dir):
    write_archives(spark.createDataFrame([], PAGES), f"{scratch_dir}/archives")
    assert read_archives(spark, f"{scratch_dir}/archives").count() == 0


def archive(records, dictionary=b"", packed=False):
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    writer = zstandard.ZstdCompressor(dict_data=data)
    stored = zstandard.compress(dictionary) if packed else dictionary
    head = (0x184D2A5D).to_bytes(4, "little") + len(stored).to_bytes(4, "little") + stored if dictionary else b""
    return [head, *(writer.compress(r) for r in records)]


def record(i, text=b"some text"):
    return encode_record(str(i), None, text, hashlib.sha1(text).hexdigest(), None, datetime.now(timezone.utc).isoformat())


def test_dictionary_is_loaded_plain_and_compressed():
    records = [record(i, b"<p>page %d of the same kind</p>" % i * 20) for i in range(200)]
    dictionary = zstandard.train_dictionary(4_000, records).as_bytes()
    for packed in (False, True):
        read = [row for _, row in decode_archive(b"".join(archive(records, dictionary, packed)))]
        assert [r["record_id"] for r in read] == [str(i) for i in range(200)] and not any(r["fault"] for r in read)


def test_damage_is_named():
    good = record(1)
    changed = {
        "length": good.replace(b"some text", b"some more text"), "payload digest": good.replace(b"some text", b"same text"),
        "payload length": good.replace(b"Content-Length: 9", b"Content-Length: 8"), "no WARC header": b"GET / HTTP/1.1",
        "no warc-date": good.replace(b"WARC-Date", b"WARC-Data"),
    }
    read = [row["fault"] for _, row in decode_archive(b"".join(archive([*changed.values(), good])))]
    assert read == [*changed, None]
    frames = archive([good, good, good])
    cut = [row["fault"] for _, row in decode_archive(b"".join(frames)[:-5])]
    assert cut == [None, None, "frame is cut off"]
    broken = bytearray(b"".join(frames))
    broken[len(frames[1]) + 30] ^= 255
    read = [row["fault"] for _, row in decode_archive(bytes(broken))]
    assert len(read) == 3 and read[0] is None and read[1] and read[2] is None
