"""Secrets in plain and wrapped text.  All credentials here are made up for the tests."""

import base64
import gzip
import hashlib
import re
import time
import tracemalloc
import zlib
from urllib.parse import quote, quote_plus

import pytest

from cradle.llm.secrets import find_secrets, scan_secrets

ACCESS = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2


def plainly(text):
    assign = re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text or "", re.ASCII)
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign if len(m[1]) >= 8]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return ",".join(s for *_, s in sorted(found))


def test_plain_secrets_of_whole_texts(spark):
    texts = [None, "", "nothing", f"ü PassWord = '{HEX}' and {ACCESS}.", "token: short", f"api_key=abcdefgh api-key=abcdefgh APIKEY\": \"{ACCESS}",
             "x " * 200_000 + f"secret:{HEX}", f"{ACCESS}{ACCESS} AKIA12", "secret=token=abcdefghi", "paſſword=abcdefghij toKen=abcdefghij", "퟿\U0001f600 " + HEX]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    for i, text in enumerate(texts):
        want = plainly(text)
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [want.count(k) for k in ("assign", "access", "hex")]
        assert set(filter(None, want.split(","))) <= set(got[i].spans.split(","))
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def wrapped(secret):
    coded = base64.b64encode(secret.encode()).decode()
    return {
        "base64": coded, "twice": base64.b64encode(coded.encode()).decode(), "url": "".join(f"%{b:02X}" for b in secret.encode()),
        "url of base64": quote(coded, safe="").replace("Q", "%51"), "unicode": "".join(f"\\u{ord(c):04x}" for c in secret),
        "gzip": base64.b64encode(gzip.compress(secret.encode())).decode(),
    }


@pytest.mark.parametrize("layer", list(wrapped("x")))
def test_wrapped_secrets_map_to_the_text(layer):
    part = wrapped(f"password={ACCESS}")[layer]
    text = f"before {part} after"
    plain, hidden = find_secrets(text)
    kinds = {kind for _, _, kind in hidden}
    assert kinds == {"assign", "access"}
    assert all(7 <= a < b <= 7 + len(part) for a, b, _ in hidden)


@pytest.mark.parametrize("layer", ["base64", "twice", "gzip"])
def test_a_repeated_wrapped_secret_is_found_at_each_place(layer):
    part = wrapped(f"password={ACCESS}")[layer]
    _, hidden = find_secrets(f"{part} and {part}")
    again = len(part) + 5
    assert hidden == [(a, a + len(part), kind) for a in (0, again) for kind in ("access", "assign")]


@pytest.mark.parametrize("width", [64, 70, 76])
@pytest.mark.parametrize("squeeze", [bytes, gzip.compress, zlib.compress])
@pytest.mark.parametrize("around", ["{}", "-----BEGIN CERTIFICATE-----\n{}\n-----END CERTIFICATE-----", "data: {}\nRegards\n"])
def test_secrets_in_wrapped_lines(width, squeeze, around):
    noise = " ".join(hashlib.sha256(bytes([i])).hexdigest()[:9] for i in range(30))
    for before in range(40, 60):  # moves the secret over a line break
        coded = base64.b64encode(squeeze(f"{noise[:before]} password={ACCESS} {noise}".encode())).decode()
        text = around.format("\r\n".join(coded[i:i + width] for i in range(0, len(coded), width)))
        _, hidden = find_secrets(text)
        assert sorted(kind for *_, kind in hidden) == ["access", "assign"]


@pytest.mark.parametrize("squeeze", [gzip.compress, zlib.compress])
@pytest.mark.parametrize("escape", [quote, quote_plus, lambda data: "".join(f"%{b:02x}" for b in data)])
def test_compressed_secrets_in_url_escapes(squeeze, escape):
    part = escape(squeeze(f"some words, password={ACCESS}".encode()))
    assert find_secrets(f"a?b={part}&c=d")[1] == [(4, 4 + len(part), "access"), (4, 4 + len(part), "assign")]


def test_decoding_ends():
    assert find_secrets("%2525252541 " * 500 + "%25" * 2000)[1] == []


@pytest.mark.parametrize("text", ["%" + "25" * 500_000, "\\" + "u005c" * 200_000, "%5C" + "u00255C" * 140_000, "/eJ" * 300_000, "%41" * 300_000, "a-" * 500_000])
def test_long_chains_of_escapes_take_seconds(text):
    began = time.monotonic()
    assert find_secrets(text)[1] == []
    assert time.monotonic() - began < 30


def test_escapes_of_escapes():
    value = "".join(f"%2525{ord(c):02X}" for c in f"token={ACCESS}")
    assert {kind for *_, kind in find_secrets(f"a {value} b")[1]} == {"assign", "access"}
    assert find_secrets("a%5Cu0070assword%253Dabcdefgh-é")[1] == [(1, 30, "assign")]


def test_a_secret_deep_in_inflated_data():
    data = b"word " * 3_000_000 + f"password={ACCESS}".encode() + b" word" * 3_000_000
    coded = base64.b64encode(gzip.compress(data)).decode()
    tracemalloc.start()
    found = find_secrets(f"x {coded}")[1]
    assert found == [(2, 2 + len(coded), "access"), (2, 2 + len(coded), "assign")]
    assert tracemalloc.get_traced_memory()[1] < 100 << 20  # inflated to 30 MB, of which a few at a time
    tracemalloc.stop()


@pytest.mark.parametrize("before", ["/", "abc/", "key-", "a_b+c/", "path/to/"])
@pytest.mark.parametrize("squeeze", [bytes, gzip.compress, zlib.compress, lambda data: gzip.compress(zlib.compress(data)), lambda data: b"\0\xff" + data + b"\0"])
def test_base64_after_separators_and_in_binary_data(before, squeeze):
    coded = base64.b64encode(squeeze(f"some words, password={ACCESS}".encode())).decode()
    assert {kind for *_, kind in find_secrets(f"see {before}{coded}")[1]} == {"assign", "access"}
