"""Parse crawled HTTP responses, handling chunked encoding, compression and charsets."""

from __future__ import annotations

import codecs
import re
import zlib
from dataclasses import dataclass

import zstandard

from playmart.llm.warc import (
    Fields,
    MalformedRecordError,
    first_field_values,
    split_message,
)

_STATUS_LINE = re.compile(r"(HTTP/\S+) +([0-9]{3})(?: +(.*))?")
_CHUNK_HEAD = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# The HTML standard requires the charset declaration to appear within this many leading bytes.
_DECLARATION_BYTES = 1024


class UnreadableBodyError(ValueError):
    """Raised when a body has an unsupported content encoding or corrupt compressed data."""


class OversizedBodyError(ValueError):
    """Raised when a decompressed body exceeds the caller's size limit."""


@dataclass(frozen=True)
class Response:
    """An HTTP response's status line, headers and raw body."""

    version: str
    status: int
    reason: str
    headers: Fields
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Response:
        status_line, headers, body = split_message(data)
        if not (match := _STATUS_LINE.fullmatch(status_line)):
            raise MalformedRecordError("no HTTP status line")
        return cls(match[1], int(match[2]), match[3] or "", headers, body)

    @property
    def media_type(self) -> str:
        """The Content-Type without parameters. If absent, a body starting with ``<`` implies HTML."""
        declared_type = self._header("Content-Type").partition(";")[0].strip()
        return declared_type or (
            "text/html" if self.body.lstrip().startswith(b"<") else ""
        )

    def payload(self) -> bytes:
        """Return the dechunked body. Crawlers often dechunk it but keep the chunked header."""
        if "chunked" not in self._header("Transfer-Encoding"):
            return self.body
        chunks, position = [], 0
        while chunk_header := _CHUNK_HEAD.match(self.body, position):
            position = chunk_header.end() + int(chunk_header[1], 16)
            chunks.append(self.body[chunk_header.end() : position])
            if not chunks[-1]:
                break
        return b"".join(chunks) if chunks else self.body

    def text(self, max_decompressed_bytes: int | None = None) -> str:
        """Decode the body, trying its BOM, header charset, in-page charset and finally UTF-8."""
        data = self.payload()
        for content_encoding in reversed(
            self._header("Content-Encoding").replace(",", " ").split()
        ):
            data = _decompress(data, content_encoding, max_decompressed_bytes)
        charsets = [
            charset
            for bom, charset in _BYTE_ORDER_MARKS.items()
            if data.startswith(bom)
        ]
        charsets += _CHARSET.findall(self._header("Content-Type"))
        charsets += _CHARSET.findall(data[:_DECLARATION_BYTES].decode("latin-1"))
        for charset in charsets:
            try:
                # Browsers decode ASCII and ISO-8859-1 as their superset, Windows-1252.
                use_cp1252 = codecs.lookup(charset).name in ("ascii", "iso8859-1")
                text = data.decode("cp1252" if use_cp1252 else charset, "replace")
                return text.encode(errors="replace").decode()
            except (LookupError, UnicodeError):
                continue
        return data.decode(errors="replace")

    def _header(self, name: str) -> str:
        return first_field_values(self.headers).get(name.lower(), "").lower()


def _decompress(data: bytes, content_encoding: str, max_bytes: int | None) -> bytes:
    read_limit = None if max_bytes is None else max_bytes + 1
    try:
        if content_encoding == "identity":
            return data
        if content_encoding == "zstd":
            decompressed = (
                zstandard.ZstdDecompressor().stream_reader(data).read(read_limit or -1)
            )
        elif content_encoding in ("gzip", "x-gzip", "deflate"):
            is_raw_deflate = content_encoding == "deflate" and not data.startswith(
                b"\x78"
            )
            wbits = -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
            decompressed = zlib.decompressobj(wbits).decompress(data, read_limit or 0)
        else:
            raise UnreadableBodyError(f"unknown content coding {content_encoding}")
    except (zlib.error, zstandard.ZstdError) as error:
        raise UnreadableBodyError(str(error)) from error
    if max_bytes is not None and len(decompressed) > max_bytes:
        raise OversizedBodyError(f"unpacks to more than {max_bytes} bytes")
    return decompressed
