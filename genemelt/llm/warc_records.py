"""Serialize WARC records as gzip members and read them from any byte offset of an archive."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is inserted.
_STORED_BLOCK_BYTES = 65_535
_BUFFER_BYTES = 4 << 20
_STEP_BYTES = 16 << 10


class CorruptArchiveError(ValueError):
    """Raised when no valid record is found at an offset where one should start."""


@dataclass(frozen=True)
class Record:
    """A WARC record spanning the byte range ``[offset, end)``. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def serialize_message(
    start_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC or HTTP message, omitting null headers and escaping header line breaks."""
    lines = [start_line]
    lines += [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    head = "\r\n".join(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return head.encode() + _HEADER_TERMINATOR + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into headers and body. Values of a repeated header are joined by commas."""
    head, _, body = data.partition(_HEADER_TERMINATOR)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    headers = {}
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers, body


def gzip_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a WARC record and compress it as a standalone gzip member."""
    record = (
        serialize_message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, compression_level, _GZIP_WBITS)


class ArchiveReader:
    """Buffered random-access reader for a single WARC file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(
        self, start: int, stop: int, skip_corrupt: bool = False
    ) -> Iterator[Record]:
        """Yield the records that start in the byte range ``[start, stop)``, reading each in full.

        Splits that partition a file yield each record exactly once. A reader that starts among the
        last few records before a corrupt region cannot distinguish them from false positives, so
        those records are assigned to the previous split.
        """
        pos = self._next_anchor(start, stop) if start else 0
        while (
            pos is not None
            and pos < self._size
            and (pos < stop or not self._is_anchor(pos))
        ):
            if record := self._record_at(pos):
                yield record
                pos = record.end
            elif skip_corrupt:
                pos = self._next_anchor(pos + 1, stop)
            else:
                raise CorruptArchiveError(
                    f"no WARC record at byte {pos} of {self._name}"
                )

    def _next_anchor(self, start: int, stop: int) -> int | None:
        for pos in range(start, min(stop, self._size), _STEP_BYTES):
            data = self._read(pos, _STEP_BYTES + len(GZIP_MAGIC) - 1)
            match_idx = -1
            while (
                match_idx := data.find(GZIP_MAGIC, match_idx + 1)
            ) >= 0 and pos + match_idx < stop:
                if self._is_anchor(pos + match_idx):
                    return pos + match_idx
        return None

    def _is_anchor(self, offset: int) -> bool:
        """Return whether ``offset`` is a confirmed top-level record boundary.

        A payload may be a nested archive that deflate stored uncompressed. Its members are also
        valid records, but a run of them cannot exceed one stored block or reach the end of the file.
        """
        pos = offset
        while pos < self._size and pos - offset <= _STORED_BLOCK_BYTES:
            if not (record := self._record_at(pos)):
                return False
            pos = record.end
        return True

    def _record_at(self, offset: int) -> Record | None:
        """Parse the record at ``offset``.

        Returns None if its gzip header, checksum, WARC header or length is invalid.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        pos = offset
        while not decompressor.eof:
            if pos >= self._size or not _VERSION_PREFIX.startswith(
                data[: len(_VERSION_PREFIX)]
            ):
                return None
            compressed = self._read(pos, _STEP_BYTES)
            try:
                data += decompressor.decompress(compressed)
            except zlib.error:
                return None
            pos += len(compressed) - len(decompressor.unused_data)
        headers, body = parse_message(bytes(data))
        length = headers.get("content-length", "")
        if (
            not data.startswith(_VERSION_PREFIX)
            or "warc-type" not in headers
            or not length.isdecimal()
        ):
            return None
        block = body[: int(length)]
        trailer = body[int(length) :]
        has_valid_length = len(block) == int(length) and not trailer.strip(b"\r\n")
        return Record(offset, pos, headers, block) if has_valid_length else None

    def _read(self, offset: int, size: int) -> bytes:
        stop = min(offset + size, self._size)
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - offset), offset
            )
            self._buffer_start = offset
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]
