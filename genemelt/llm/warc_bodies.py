"""Decode archived HTTP response bodies, which crawlers store in their raw wire format."""

import codecs
import re
import zlib
from collections.abc import Callable
from contextlib import suppress

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from genemelt.llm.columns import with_struct_fields

MAX_BODY_BYTES = 64 << 20

_DECODED_BODY_TYPE = pa.struct({"html": pa.string(), "problem": pa.string()})
_DECODING_HEADERS = ("content-type", "content-encoding", "transfer-encoding")
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]{1,16}) *(?:;[^\r\n]*)?\r?\n"
)
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
_META_CHARSET_PATTERN = rf"<meta[^>]*{_CHARSET_PATTERN}"
_META_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets using a superset, and pages rely on that behavior.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "iso8859-1": "cp1252",
    "shift_jis": "cp932",
}


class BodyDecodeError(ValueError):
    """Raised when a body cannot be decoded. The message becomes the row's ``problem`` value."""


def with_html(records: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Add an ``html`` column to ``read_warc`` output by applying ``decode_body`` to each payload.

    No rows are dropped. If a body is corrupt, uses an unknown encoding, or decompresses to more
    than ``max_bytes`` (e.g. a decompression bomb), ``html`` is null and ``problem`` holds the reason.
    A null or empty payload, as in a revisit record, yields an empty string. Does not shuffle.
    """

    def decode_row(payload: bytes | None, *headers: str | None) -> dict[str, str]:
        try:
            return {
                "html": decode_body(
                    payload or b"", *(h or "" for h in headers), max_bytes
                )
            }
        except BodyDecodeError as error:
            return {"problem": str(error)}

    def decode_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            (decode_row(*row) for row in rows), _DECODED_BODY_TYPE, size=len(columns[0])
        )

    decode_udf = F.arrow_udf(
        decode_batch, from_arrow_type(_DECODED_BODY_TYPE)
    ).asNondeterministic()
    return with_struct_fields(
        records,
        decode_udf("payload", *(F.col("http_headers")[h] for h in _DECODING_HEADERS)),
    )


def decode_body(
    body: bytes,
    content_type: str = "",
    content_encoding: str = "",
    transfer_encoding: str = "",
    max_bytes: int = MAX_BODY_BYTES,
) -> str:
    """Decode an HTTP body to text, handling chunked, gzip, deflate and zstd encodings.

    Many crawlers decode a body but keep its encoding header, so an encoding is skipped if the
    body's leading bytes do not match it. The charset comes from a byte order mark, the header or a
    ``meta`` tag, in that order, and defaults to UTF-8. Invalid bytes are replaced with U+FFFD.
    """
    encodings = re.findall(r"[\w-]+", f"{content_encoding} {transfer_encoding}".lower())
    for encoding in reversed(encodings if body else []):
        if encoding not in _DECODERS:
            raise BodyDecodeError("unknown_coding")
        try:
            body = _DECODERS[encoding](body, max_bytes)
        except (zlib.error, zstandard.ZstdError) as error:
            raise BodyDecodeError("damaged") from error

    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body.decode(charset, "replace")
    head = body[:_META_BYTES].decode("ascii", "replace").lower()
    for label in re.findall(_CHARSET_PATTERN, content_type.lower()) + re.findall(
        _META_CHARSET_PATTERN, head
    ):
        with suppress(LookupError, UnicodeError):
            charset = codecs.lookup(label).name
            # Round-trip through UTF-8: some codecs emit lone surrogates, which Spark cannot store.
            return (
                body.decode(_CHARSET_SUPERSETS.get(charset, charset), "replace")
                .encode()
                .decode()
            )
    return body.decode(errors="replace")


def _decode_chunked(body: bytes, _: int) -> bytes:
    chunks, pos = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, pos):
        if not (chunk_size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        pos = min(chunk_header.end() + chunk_size, len(body))
        chunks.append(body[chunk_header.end() : pos])
    if chunks:
        raise BodyDecodeError("damaged")
    return body


def _decode_gzip(body: bytes, max_bytes: int) -> bytes:
    is_gzip = body.startswith(b"\x1f\x8b")
    return _inflate(body, 16 + zlib.MAX_WBITS, max_bytes) if is_gzip else body


def _decode_deflate(body: bytes, max_bytes: int) -> bytes:
    """Decompress zlib-wrapped or raw deflate. Servers send both; raw deflate has no magic bytes."""
    has_header = body[:1] == b"\x78" and int.from_bytes(body[:2]) % 31 == 0
    try:
        return _inflate(
            body, zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS, max_bytes
        )
    except zlib.error:
        if has_header:
            raise
        return body


def _inflate(body: bytes, window_bits: int, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(window_bits)
    return _validate_decompressed_body(
        decompressor.decompress(body, max_bytes + 1), decompressor.eof, max_bytes
    )


def _decode_zstd(body: bytes, max_bytes: int) -> bytes:
    """Decompress a zstd body in two passes.

    Only ``stream_reader`` can limit the output size, and only ``decompressobj`` detects truncation.
    """
    if not body.startswith(zstandard.FRAME_HEADER):
        return body
    _validate_decompressed_body(
        zstandard.ZstdDecompressor().stream_reader(body).read(max_bytes + 1),
        True,
        max_bytes,
    )
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    return _validate_decompressed_body(
        decompressor.decompress(body), decompressor.eof, max_bytes
    )


def _validate_decompressed_body(
    body: bytes, reached_eof: bool, max_bytes: int
) -> bytes:
    if len(body) > max_bytes:
        raise BodyDecodeError("too_large")
    if not reached_eof:
        raise BodyDecodeError("damaged")
    return body


_DECODERS: dict[str, Callable[[bytes, int], bytes]] = {
    "chunked": _decode_chunked,
    "deflate": _decode_deflate,
    "gzip": _decode_gzip,
    "identity": lambda body, _: body,
    "x-gzip": _decode_gzip,
    "zstd": _decode_zstd,
}
