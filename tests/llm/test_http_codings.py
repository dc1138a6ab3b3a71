"""Tests for HTTP content and transfer decoding, using synthetic valid and corrupt bodies."""

import gzip
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.http_codings import BodyDecodeError, decode_body

CODINGS = [
    ("identity", bytes),
    ("GZIP", gzip.compress),
    ("x-gzip", lambda body: gzip.compress(body[:3]) + gzip.compress(body[3:])),
    ("deflate", zlib.compress),
    ("deflate", lambda body: zlib.compress(body, wbits=-zlib.MAX_WBITS)),
]


def chunked(body: bytes, size: int) -> bytes:
    chunks = [body[start : start + size] for start in range(0, len(body), size)]
    return b"".join(
        b"%X;note=1\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


@settings(database=None, deadline=None, derandomize=True)
@given(st.binary(), st.lists(st.sampled_from(CODINGS), max_size=3), st.integers(0, 20))
def test_stacked_codings_round_trip(content, codings, chunk_size):
    body = content
    headers = {"content-encoding": ", ".join(name for name, _ in codings)}
    for _, encode in codings:
        body = encode(body)
    if chunk_size:
        body, headers["transfer-encoding"] = chunked(body, chunk_size), "chunked"
    assert decode_body(body, headers, 1 << 20) == content


@pytest.mark.parametrize(
    ("body", "coding", "reason"),
    [
        (b"5\r\nab", "chunked", "break off"),
        (b"plain", "gzip", "damaged"),
        (b"plain", "br", "unknown coding br"),
        (zlib.compress(bytes(101)), "deflate", "over 100 bytes"),
    ],
)
def test_rejects_undecodable_or_oversized_body(body, coding, reason):
    with pytest.raises(BodyDecodeError, match=reason):
        decode_body(body, {"transfer-encoding": coding}, 100)


def test_accepts_empty_body_and_content_at_size_limit():
    headers = {"content-encoding": "gzip"}
    assert decode_body(b"", headers, 100) == b""
    assert decode_body(gzip.compress(bytes(100)), headers, 100) == bytes(100)
