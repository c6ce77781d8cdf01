"""Read and write bundles of named records in the Zstandard seekable format.

A bundle contains, in order:

1. independent frames, each containing only complete records;
2. a skippable frame that maps each record ID to its frame, offset and length;
3. the format's seek table, with the compressed and uncompressed size of every preceding frame.

Any Zstandard decoder can decompress a bundle into the concatenated records.
"""

import io
import json
import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers: the seek table's frame and footer, and the skippable frame of the record map.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_RECORD_MAP_MAGIC = 0x184D2A50

# Layouts: (magic, size), (compressed size, uncompressed size) and (frame count, flags, magic).
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class RecordLocation(NamedTuple):
    """Location of a record. The offset is relative to the start of its decompressed frame."""

    record_id: str
    frame: int
    offset: int
    length: int


class BundleWriter:
    """Writes one bundle to a stream, buffering at most one frame in memory."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self.places: list[RecordLocation] = []
        self.bytes_written = 0
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record_id: str, record: bytes) -> None:
        """Append a record, then flush the frame if it has reached ``frame_bytes``."""
        self.places.append(
            RecordLocation(
                record_id, len(self._entries), len(self._pending), len(record)
            )
        )
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()

    def finish(self) -> None:
        """Write the last frame, the record map and the seek table."""
        if self.places and self.places[-1].frame == len(self._entries):
            self._end_frame()
        record_map = self._compressor.compress(json.dumps(self.places).encode())
        self._write_frame(
            _pack_skippable_frame(_RECORD_MAP_MAGIC, record_map), plain_size=0
        )
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join([*self._entries, footer]))
        )

    def _end_frame(self) -> None:
        self._write_frame(self._compressor.compress(self._pending), len(self._pending))
        self._pending = bytearray()

    def _write_frame(self, frame: bytes, plain_size: int) -> None:
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), plain_size))
        self.bytes_written += len(frame)


class BundleReader:
    """Provides random access to a bundle's records, reading only the footer and required frames."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        end = stream.seek(0, io.SEEK_END)
        footer_offset = end - struct.calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, end)
        )
        if magic != _FOOTER_MAGIC or flags:
            raise ValueError("the bundle does not end in a seek table")
        seek_table = self._read(
            footer_offset - n_frames * struct.calcsize(_ENTRY_FORMAT), footer_offset
        )
        self._starts = [
            0,
            *accumulate(
                size for size, _ in struct.iter_unpack(_ENTRY_FORMAT, seek_table)
            ),
        ]

    def places(self) -> list[RecordLocation]:
        """Return the location of every record, in write order."""
        start = self._starts[-2] + struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
        entries = json.loads(
            self._decompressor.decompress(self._read(start, self._starts[-1]))
        )
        return [RecordLocation(*entry) for entry in entries]

    def records(self, locations: Iterable[RecordLocation]) -> Iterator[bytes]:
        """Yield the records at ``locations``, decompressing a frame once for consecutive reads."""
        for frame, frame_locations in groupby(
            locations, key=lambda location: location.frame
        ):
            decompressed = self._decompressor.decompress(
                self._read(*self._starts[frame : frame + 2])
            )
            for location in frame_locations:
                yield decompressed[location.offset : location.offset + location.length]

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise ValueError("the bundle is cut short")
        self._stream.seek(start)
        return self._stream.read(end - start)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content
