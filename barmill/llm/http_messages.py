"""Parse WARC and HTTP headers and decode HTTP response bodies."""

import codecs
import re
import zlib
from contextlib import suppress

import pyarrow as pa

# Decompression fails beyond this size so that a decompression bomb cannot exhaust task memory.
MAX_UNPACKED_BYTES = 256 * 1024 * 1024

# Content-Encoding values that Arrow decompresses, mapped to Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_READ_BYTES = 256 * 1024

_HEADER_END = re.compile(rb"\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class HttpMessage:
    """A message parsed into its ``first_line``, header ``fields`` and ``body``.

    Header order, case and duplicates are preserved.
    """

    def __init__(self, content: bytes):
        separator = _HEADER_END.search(content)
        header, self.body = (
            (content[: separator.start()], content[separator.end() :])
            if separator
            else (content, b"")
        )
        first_line, *lines = header.decode("utf-8", "replace").split("\n")
        self.first_line = first_line.strip()
        self.fields: list[list[str]] = []
        for line in lines:
            if line.startswith((" ", "\t")) and self.fields:
                self.fields[-1][1] += f" {line.strip()}"
            elif ":" in line:
                name, _, value = line.partition(":")
                self.fields.append([name.strip(), value.strip()])
        self._by_name = {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, lowercase_name: str) -> str:
        """Return the first value of a header, or an empty string if it is missing."""
        return self._by_name.get(lowercase_name, "")


def decode_response_body(response: HttpMessage) -> str:
    """Dechunk and decompress a response body, then decode it using its declared charset.

    Invalid bytes are replaced with U+FFFD. Raises ``ValueError`` if the content encoding is
    unsupported or decompression fails.
    """
    body = response.body
    if "chunked" in response.get("transfer-encoding").lower():
        body = _decode_chunked_body(body)
    for encoding in reversed(
        response.get("content-encoding").lower().replace(",", " ").split()
    ):
        if body and encoding != "identity":
            body = _decompress_body(body, encoding)

    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body.decode(charset, "replace")
    charset_match = _CHARSET.search(
        f"{response.get('content-type')} {body[:1024].decode('latin-1')}"
    )
    try:
        charset = codecs.lookup(charset_match[1] if charset_match else "utf-8").name
        # Browsers treat ASCII and ISO-8859-1 as Windows-1252, and pages rely on it.
        return body.decode(
            "cp1252" if charset in ("ascii", "iso8859-1") else charset, "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it has no chunks.

    Some crawlers dechunk the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("gzip", "x-gzip", "deflate"):
        for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(window_bits)
            try:
                content = decompressor.decompress(body, MAX_UNPACKED_BYTES)
            except zlib.error:
                continue
            if decompressor.eof:
                return content
    elif encoding in _ARROW_CODECS:
        content = bytearray()
        with suppress(OSError), pa.input_stream(
            memoryview(body), _ARROW_CODECS[encoding]
        ) as stream:
            while len(content) <= MAX_UNPACKED_BYTES:
                if not (chunk := stream.read(_READ_BYTES)):
                    return bytes(content)
                content += chunk
    raise ValueError(f"content coding {encoding} cannot be undone")
