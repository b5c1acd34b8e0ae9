"""Task-level access to a WARC file: find candidate records in a byte range and read records at known offsets."""

import gzip
import re
import zlib
from collections.abc import Iterator
from typing import Self

import numpy as np
from pyarrow.fs import FileSystem

_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_RE = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n){1,1000}+)\r\n"
)
_CONTENT_LENGTH_RE = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_READ_BYTES = 64 << 10


class CorruptArchiveError(ValueError):
    """Raised when the records do not form a contiguous chain from the start of the file to its end."""


class Archive:
    """Random-access reader for a WARC file, uncompressed or with one gzip member per record. Reads bytes on demand."""

    def __init__(self, uri: str):
        filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        self.uri = uri
        self._file = filesystem.open_input_file(path)
        self._size = self._file.size()
        self._is_gzip = self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def candidates(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the candidate records that begin in a byte range.

        A payload can contain arbitrary bytes, including whole records, so a candidate can only be verified by
        following the record chain from the start of the file.
        """
        magic = _GZIP_MAGIC if self._is_gzip else _WARC_MAGIC
        content = bytearray(self._read(start, end + len(magic) - 1))
        positions = [match.start() for match in re.finditer(re.escape(magic), content)]
        if self._is_gzip:
            successors = [self._member_end(start + pos) for pos in positions]
        else:
            self._complete_header(content, start, positions[-1] if positions else None)
            blocks = (_find_block(content, pos) for pos in positions)
            successors = [
                block and start + block.stop + len(_BLANK_LINE) for block in blocks
            ]
        spans = [
            (start + pos, stop)
            for pos, stop in zip(positions, successors)
            if stop and stop <= self._size
        ]
        return tuple(np.array(spans, np.int64).reshape(-1, 2).T)

    def records(self, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
        """Yield the header fields (lowercase keys) and content block of each record between two verified boundaries."""
        content = (
            gzip.decompress(self._read(start, end))
            if self._is_gzip
            else self._read(start, end)
        )
        pos = 0
        while pos < len(content):
            block = _find_block(content, pos)
            if not block or not content.startswith(_BLANK_LINE, block.stop):
                raise CorruptArchiveError(
                    f"The record at byte {start} of {self.uri} does not end where it says."
                )
            unfolded_header = re.sub(
                r"\r\n[ \t]+", " ", content[pos : block.start].decode(errors="replace")
            )
            fields = (
                line.partition(":") for line in unfolded_header.split("\r\n")[1:-2]
            )
            yield {
                name.lower(): value.strip(" \t") for name, _, value in fields
            }, content[block]
            pos = block.stop + len(_BLANK_LINE)

    def _read(self, start: int, end: int) -> bytes:
        return (
            self._file.read_at(min(end, self._size) - start, start)
            if start < self._size
            else b""
        )

    def _complete_header(
        self, content: bytearray, base_offset: int, pos: int | None
    ) -> None:
        """Extend ``content`` in place until it holds the full candidate header at ``pos`` or reaches EOF."""
        while (
            pos is not None
            and content.find(_BLANK_LINE, pos) < 0
            and base_offset + len(content) < self._size
        ):
            pos = max(pos, len(content) - len(_BLANK_LINE))
            content += self._read(
                base_offset + len(content), base_offset + len(content) + _READ_BYTES
            )

    def _member_end(self, offset: int) -> int | None:
        """Return the end offset of the gzip member at ``offset``, or ``None`` if invalid. Discards the content."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        while chunk := self._read(offset, offset + _READ_BYTES // 4):
            offset += len(chunk)
            try:
                decompressor.decompress(chunk)
            except zlib.error:
                return None
            if decompressor.eof:
                return offset - len(decompressor.unused_data)
        return None


def _find_block(content: bytes | bytearray, pos: int) -> slice | None:
    """Return the slice of the record's content block, or ``None`` if no well-formed header starts at ``pos``."""
    header_match = _HEADER_RE.match(content, pos)
    length_match = header_match and _CONTENT_LENGTH_RE.search(
        content, pos, header_match.end()
    )
    return length_match and slice(
        header_match.end(), header_match.end() + int(length_match[1])
    )


def split_http(fields: dict[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a content block into its HTTP header (``None`` if absent) and its raw payload."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return None, block
    header, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return header.decode("latin-1"), b"".join(payload)
