"""Executor-side functions for locating and decompressing gzip members.

A gzip file is a sequence of *members*, each with its own header and checksum. Log shippers append
one per flush. Like :mod:`opslens.sources.file_tasks`, this module is pickled by value.
"""

import sys
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from opslens.sources.file_tasks import (
    BLOCK_BYTES,
    RecordBatches,
    rows_to_batches,
    resolve_uri,
    batches_to_rows,
)

MEMBER_RUNS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "is_sound": pa.bool_(),
        "line_ends": pa.int64(),
        "head": pa.binary(),
        "tail": pa.binary(),
    }
)
INNER_LINES_SCHEMA = pa.schema(
    {"source_file": pa.string(), "line": pa.binary(), "proof": pa.string()}
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# The decompressor copies any unconsumed input, so keep input chunks small.
_DECOMPRESS_CHUNK_BYTES = 2**15


@dataclass
class _MemberRun:
    """A run of adjacent members, with the text before its first newline and after its last."""

    start: int
    stop: int
    is_sound: bool = True
    line_ends: int = 0
    head: bytes = b""
    tail: bytes = b""

    def add_text(self, head: bytes, newline_count: int, tail: bytes) -> None:
        if not self.line_ends:
            self.head += head
        self.tail = tail if newline_count else self.tail + tail
        self.line_ends += newline_count


class _GzipBlockReader:
    """Buffered gzip member reader that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile, position: int) -> None:
        self.position = position
        self._file = file
        self._block = b""
        self._block_start = 0

    def find_header(self, stop: int) -> bool:
        """Seek to the next candidate header before ``stop`` and return whether one was found."""
        while self.position < stop and len(chunk := self._ahead()) >= len(_GZIP_MAGIC):
            if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
                self.position += magic_offset
                return self.position < stop
            self.position += len(chunk) - len(_GZIP_MAGIC) + 1
        return False

    def inflate_member(self) -> Iterator[bytes]:
        """Decompress one member, raising ``zlib.error`` if corrupt or ``EOFError`` if truncated."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            chunk = self._ahead()
            text = decompressor.decompress(chunk, BLOCK_BYTES)
            unused = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self.position += len(chunk) - len(unused)
            if not (chunk or text or decompressor.eof):
                raise EOFError
            yield text

    def _ahead(self) -> bytes:
        remaining = self._file.size() - self.position
        offset = self.position - self._block_start
        if offset < 0 or offset + min(remaining, _DECOMPRESS_CHUNK_BYTES) > len(
            self._block
        ):
            self._block = self._file.read_at(min(remaining, BLOCK_BYTES), self.position)
            self._block_start, offset = self.position, 0
        return self._block[offset : offset + _DECOMPRESS_CHUNK_BYTES]


def find_runs(batches: RecordBatches) -> RecordBatches:
    """Find the runs of members that start in each ``(path, start, stop)`` byte range.

    The output follows :data:`MEMBER_RUNS_SCHEMA`. A run is either a sequence of valid members or a
    single member truncated by the end of the file.
    """
    runs = (
        (uri, *astuple(run))
        for uri, *byte_range in batches_to_rows(batches)
        for run in _scan_member_runs(uri, *byte_range)
    )
    return rows_to_batches(runs, MEMBER_RUNS_SCHEMA)


def read_inner_lines(batches: RecordBatches) -> RecordBatches:
    """Read the lines between the first and last newline of each run.

    Input rows are ``(source_file, proof, path, start, stop)``.
    """
    for source_file, status, *run in batches_to_rows(batches):
        skip_lines = 1
        for text in _read_line_aligned_blocks(*run):
            lines, skip_lines = (
                pc.split_pattern(pa.array([text]), b"\n").flatten()[skip_lines:],
                0,
            )
            file_names, statuses = (
                pa.repeat(value, len(lines)) for value in (source_file, status)
            )
            yield pa.record_batch(
                [file_names, lines, statuses], schema=INNER_LINES_SCHEMA
            )


def _scan_member_runs(uri: str, start: int, stop: int) -> Iterator[_MemberRun]:
    run = None
    for member in _members(uri, start, stop):
        if run and run.stop == member.start and member.is_sound:
            run.stop = member.stop
            run.add_text(member.head, member.line_ends, member.tail)
            continue
        if run:
            yield run
        run = member
    if run:
        yield run


def _members(uri: str, start: int, stop: int) -> Iterator[_MemberRun]:
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as raw:
        reader = _GzipBlockReader(raw, start)
        while reader.find_header(stop):
            member = _MemberRun(reader.position, raw.size(), is_sound=False)
            with suppress(zlib.error):
                with suppress(EOFError):
                    for text in reader.inflate_member():
                        head, tail = text.partition(b"\n")[0], text.rpartition(b"\n")[2]
                        member.add_text(head, text.count(b"\n"), tail)
                    member.stop, member.is_sound = reader.position, True
                if member.is_sound or member.line_ends or member.head:
                    yield member
            if not member.is_sound:
                reader.position = member.start + 1


def _read_line_aligned_blocks(uri: str, start: int, stop: int) -> Iterator[bytes]:
    """Yield a run's decompressed text in large blocks, each ending just before a newline."""
    filesystem, path = resolve_uri(uri)
    buffer = bytearray()
    with filesystem.open_input_file(path) as raw, suppress(EOFError):
        if raw.size() < stop:
            raise OSError(f"{uri} has shrunk since its members were checked")
        reader = _GzipBlockReader(raw, start)
        while reader.position < stop:
            for text in reader.inflate_member():
                buffer += text
                if len(buffer) >= BLOCK_BYTES and b"\n" in text:
                    block, _, buffer = buffer.rpartition(b"\n")
                    yield bytes(block)
    if b"\n" in buffer:
        yield bytes(buffer.rpartition(b"\n")[0])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
