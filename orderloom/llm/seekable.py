"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can decompress the file sequentially.
"""

import re
import struct
from itertools import accumulate

import zstandard
from pyarrow import fs

# Magic numbers and struct layouts defined by the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class SeekableWriter:
    """Write records to a new file in frames of about ``frame_bytes``, never splitting a record."""

    def __init__(self, uri: str, frame_bytes: int):
        filesystem, path = _resolve_uri(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        self._file = filesystem.open_output_stream(path, compression=None)
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame_bytes = frame_bytes
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def __enter__(self) -> "SeekableWriter":
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._file:
            if exc_type is None:
                self._end_frame()
                footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
                seek_table = b"".join(self._entries) + footer
                self._file.write(
                    struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
                )

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def size(self) -> int:
        """Return the number of compressed bytes written so far."""
        return self._file.tell()

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._file.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
            self._pending.clear()


class SeekableReader:
    """Provide random access to a file's frames using its seek table."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_uri(uri)
        self._file = filesystem.open_input_file(path)
        footer_offset = max(0, self._file.size() - _FOOTER_BYTES)
        footer = self._file.read_at(_FOOTER_BYTES, footer_offset).rjust(_FOOTER_BYTES)
        num_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} does not end in a plain seek table")
        seek_table = self._file.read_at(
            num_frames * _ENTRY_BYTES, footer_offset - num_frames * _ENTRY_BYTES
        )
        self._starts = [
            0,
            *accumulate(size for size, _ in struct.iter_unpack(_ENTRY, seek_table)),
        ]

    def __enter__(self) -> "SeekableReader":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def frame(self, frame_index: int) -> bytes:
        """Read and decompress one frame. A corrupt frame fails its checksum and raises."""
        start, end = self._starts[frame_index : frame_index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
