"""Serialization and parsing of WARC 1.1 records (ISO 28500). Payloads are read only on demand."""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from gradeworks.errors import GradeworksError

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)[^\r\n]*\r\n")
# A gzip header with the WARC "sl" extra field, which holds the member's compressed and uncompressed lengths.
_GZIP_HEADER = "<16sII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER)
_GZIP_WITH_LENGTHS = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_HEADER_STEP = 1 << 10
_READ_STEP = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(GradeworksError):
    """Raised when an archive is truncated or contains invalid WARC data."""


def serialise_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, as its own gzip member if ``compress``. Control characters in headers are percent-encoded."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}")
        for name, value in fields.items()
    )
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines, "", ""]).encode(), block, b"\r\n\r\n"]
    )
    if not compress:
        return record
    body = zlib.compress(record, 3, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _GZIP_HEADER,
            _GZIP_WITH_LENGTHS,
            _GZIP_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


class RecordReader:
    """Reader for a byte range of an uncompressed or gzipped archive. The range must align with record boundaries.

    Iteration yields each record's headers with lowercase names. If :meth:`payload` is not called, the block is
    skipped with a seek, or decompressed and discarded when the gzip member's length is unknown.
    """

    def __init__(self, file: BinaryIO, start: int, end: int):
        file.seek(start)
        self._gzipped = file.read(2) == b"\x1f\x8b"
        file.seek(start)
        self._file, self._end = file, end
        self._held, self._block_left = b"", 0
        self._inflater = None
        self._member_end = None
        self._member_left = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while raw_header := self._next_head():
            version, *lines = _FOLDED_LINE.sub(
                " ", raw_header.decode(errors="replace")
            ).split("\n")
            fields = (line.partition(":") for line in lines)
            headers = {name.lower(): value.strip(" \t\r") for name, _, value in fields}
            if (
                not version.startswith("WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise CorruptArchiveError(
                    f"There is no record header before byte {self._file.tell()}."
                )
            self._block_left = int(headers["content-length"])
            yield headers
            self._skip_block()

    def payload(self, headers: Mapping[str, str]) -> bytes:
        """Return the current record's block or, for an HTTP message, its body with any chunked encoding removed."""
        block = b"".join(self._block_parts())
        if not headers.get("content-type", "").lower().startswith("application/http"):
            return block
        http_head, *body = _BLANK_LINE.split(block, 1)
        body = b"".join(body)
        return _decode_chunked_body(body) if _CHUNKED.search(http_head) else body

    def _next_head(self) -> bytes:
        while not (
            separator := _BLANK_LINE.search(buffer := self._held.lstrip(b"\r\n"))
        ):
            chunk = self._read(max(_HEADER_STEP, len(buffer)))
            if not chunk and not buffer:
                return b""
            if not chunk or len(buffer) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError(
                    f"A record header does not end by byte {self._file.tell()}."
                )
            self._held = buffer + chunk
        self._held = buffer[separator.end() :]
        return buffer[: separator.start()]

    def _block_parts(self) -> Iterator[bytes]:
        while self._block_left:
            buffer = self._held or self._read(min(self._block_left, _READ_STEP))
            if not buffer:
                raise CorruptArchiveError("The last record is cut short.")
            chunk, self._held = buffer[: self._block_left], buffer[self._block_left :]
            self._block_left -= len(chunk)
            yield chunk

    def _skip_block(self) -> None:
        unread_bytes = self._block_left - len(self._held)
        seek_offset = None
        if unread_bytes > 0 and not self._gzipped:
            seek_offset = self._file.tell() + unread_bytes
        elif (
            unread_bytes > 0
            and self._inflater
            and 0 <= self._member_left - unread_bytes <= 4
        ):
            seek_offset = self._member_end
        if seek_offset and seek_offset <= self._end:
            self._file.seek(seek_offset)
            self._held, self._block_left, self._inflater = b"", 0, None
        for _ in self._block_parts():
            pass

    def _read(self, size: int) -> bytes:
        """Read up to ``size`` uncompressed bytes. The result is empty only at the end of the range."""
        if not self._gzipped:
            return self._file.read(min(size, self._end - self._file.tell()))
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(size)
            try:
                decompressed = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"The gzip data before byte {self._file.tell()} is damaged."
                ) from error
            self._member_left -= len(decompressed)
            if self._inflater.eof:
                self._file.seek(self._file.tell() - len(self._inflater.unused_data))
                self._inflater = None
            elif not compressed and not decompressed:
                raise CorruptArchiveError("The last gzip member is cut short.")
            if decompressed:
                return decompressed
        return b""

    def _open_member(self) -> bool:
        start = self._file.tell()
        if start >= self._end:
            return False
        header = self._file.read(_GZIP_HEADER_BYTES).ljust(_GZIP_HEADER_BYTES)
        prefix, compressed_size, uncompressed_size = struct.unpack(_GZIP_HEADER, header)
        has_lengths = (
            prefix[3] & 4
            and prefix[12:] == _GZIP_WITH_LENGTHS[12:]
            and compressed_size > _GZIP_HEADER_BYTES
        )
        self._member_end, self._member_left = (
            start + compressed_size if has_lengths else None
        ), uncompressed_size
        self._inflater = zlib.decompressobj(wbits=31)
        self._file.seek(start)
        return True


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Some crawlers store it already decoded, in which case it is returned unchanged."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, min(position, len(body))):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        position = size_line.end() + size
        chunks.append(body[size_line.end() : position])
    return body
