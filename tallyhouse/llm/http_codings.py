"""Decode the transfer and content encodings of an HTTP body (RFC 9110 and 9112).

Crawlers archive a body as the server sent it, which is often chunked, compressed or both.
"""

import re
import zlib
from collections.abc import Mapping

_CHUNK_SIZE_RE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_GZIP = 16 + zlib.MAX_WBITS
_ZLIB = zlib.MAX_WBITS
_BARE = -zlib.MAX_WBITS


class BodyDecodeError(ValueError):
    pass


def decode_body(body: bytes, headers: Mapping[str, str], max_bytes: int) -> bytes:
    """Decode an HTTP body. Header names must be lower-case. An empty body is returned unchanged.

    Raises BodyDecodeError if the body is corrupt, uses an unknown encoding or decompresses to more
    than `max_bytes`.
    """
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        if not body or encoding == "identity":
            continue
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in ("gzip", "x-gzip"):
            body = _decompress(body, _GZIP, max_bytes)
        elif encoding == "deflate":
            # Many servers omit the zlib wrapper that the standard requires.
            has_zlib_header = (
                body[0] & 0x0F == zlib.DEFLATED and int.from_bytes(body[:2]) % 31 == 0
            )
            body = _decompress(body, _ZLIB if has_zlib_header else _BARE, max_bytes)
        else:
            raise BodyDecodeError(f"unknown coding {encoding}")
    return body


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_RE.match(body, position):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    raise BodyDecodeError("the chunks break off")


def _decompress(body: bytes, wbits: int, max_bytes: int) -> bytes:
    """Decompress a single stream or concatenated gzip members. Trailing bytes are ignored."""
    content = bytearray()
    while True:
        decompressor = zlib.decompressobj(wbits)
        try:
            content += decompressor.decompress(body, max_bytes - len(content) + 1)
        except zlib.error as error:
            raise BodyDecodeError(f"damaged stream: {error}") from error
        if len(content) > max_bytes:
            raise BodyDecodeError(f"over {max_bytes} bytes when inflated")
        if not decompressor.eof:
            raise BodyDecodeError("the stream breaks off")
        body = decompressor.unused_data
        if wbits != _GZIP or not body.startswith(b"\x1f\x8b"):
            return bytes(content)
