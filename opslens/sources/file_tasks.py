"""Executor-side file I/O, implemented as ``mapInArrow`` functions.

These handle cases that Spark's built-in readers do not: files selected by a distributed listing,
gzip files with any extension, hidden files, and files too large for a single binary value. Content
is streamed in blocks rather than loaded fully into memory. The module is pickled by value, so
executors need ``pyarrow`` but not this package.
"""

import hashlib
import io
import posixpath
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

BLOCK_BYTES = 4 * 2**20
ROWS_PER_BATCH = 1_000
LINES_PER_BATCH = 10_000

RecordBatches = Iterable[pa.RecordBatch]

LINES = pa.schema(
    {"source_file": pa.string(), "line": pa.binary(), "fault": pa.string()}
)
DIGESTS = pa.schema(
    {"rel_path": pa.string(), "md5": pa.string(), "size_bytes": pa.int64()}
)
RANGE_DIGESTS = pa.schema(
    {
        "rel_path": pa.string(),
        "start": pa.int64(),
        "size_bytes": pa.int64(),
        "md5": pa.string(),
    }
)

# Magic bytes of gzip, zlib, bzip2, Zstandard and LZ4 files, mapped to their Arrow codecs.
_MAGIC = {
    b"\x1f\x8b": "gzip",
    b"\x78\x9c": "gzip",
    b"BZh": "bz2",
    b"\x28\xb5\x2f\xfd": "zstd",
    b"\x04\x22\x4d\x18": "lz4",
}

_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*|)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    match = _URI.fullmatch(uri)
    scheme, authority, path = match.groups("") if match else ("file", "", uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, prefix = _filesystem_cache[base_uri]
    return filesystem, prefix.rstrip("/") + path


def batches_to_rows(batches: RecordBatches) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = ROWS_PER_BATCH
) -> RecordBatches:
    """Convert tuples to Arrow record batches of at most ``size`` rows."""
    for chunk in batched(rows, size):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def read_lines(batches: RecordBatches, tolerant: bool) -> RecordBatches:
    """Read the :data:`LINES` starting in each ``(path, source_file, codec, start, stop)`` split.

    If a codec is set (including ``detect``), the entire file is read. A read error fails the task
    unless ``tolerant`` is set, in which case the lines read so far are followed by a row with a
    null ``line`` and the error message in ``fault``.
    """
    for uri, source_file, codec, start, stop in batches_to_rows(batches):
        try:
            for lines in _lines(uri, codec, start, stop):
                yield from _batch_lines_with_source(source_file, lines)
        except OSError as error:
            if not tolerant:
                file_format = "gzip" if codec == "gzip" else "text"
                raise OSError(f"cannot read {uri} as {file_format}: {error}") from error
            yield from rows_to_batches([(source_file, None, str(error))], LINES)


def digest_files(batches: RecordBatches) -> RecordBatches:
    """Hash the raw bytes of each ``(rel_path, path)`` file and return :data:`DIGESTS` batches."""
    return rows_to_batches(
        ((rel_path, *_digest(uri)) for rel_path, uri in batches_to_rows(batches)),
        DIGESTS,
    )


def copy_files(batches: RecordBatches) -> RecordBatches:
    """Copy each ``(rel_path, source, target)`` and return the :data:`DIGESTS` of the copies.

    Each copy is written to a temporary file, read back, and renamed only if its checksum matches
    the source. Failed copies are deleted. Temporary names include the task attempt number, so
    attempts do not collide and a rerun overwrites files left behind by a killed task.
    """
    return rows_to_batches(
        ((rel_path, *_copy(*uris)) for rel_path, *uris in batches_to_rows(batches)),
        DIGESTS,
    )


def digest_ranges(batches: RecordBatches) -> RecordBatches:
    """Compute :data:`RANGE_DIGESTS` for ``(rel_path, path, start, size)`` ranges, up to EOF."""
    digests = (
        (rel_path, start, *reversed(_hash(_read_range_blocks(uri, start, size))))
        for rel_path, uri, start, size in batches_to_rows(batches)
    )
    return rows_to_batches(digests, RANGE_DIGESTS)


def assemble_files(batches: RecordBatches) -> RecordBatches:
    """Concatenate consecutive ``(rel_path, target, source, start, size, md5)`` ranges per target.

    Targets are written as in :func:`copy_files`, and committed only if every range checksum matches.
    """
    digests = (
        (
            rel_path,
            *_write_verified(
                target, partial(_hash, _read_verified_blocks(ranges)), rel_path
            ),
        )
        for (rel_path, target), ranges in groupby(
            batches_to_rows(batches), itemgetter(0, 1)
        )
    )
    return rows_to_batches(digests, DIGESTS)


def move_files(batches: RecordBatches) -> RecordBatches:
    """Move each ``(source, target)`` within its file system, skipping files already moved."""
    for batch in batches:
        for source, target in batches_to_rows([batch]):
            (filesystem, src), (_, dst) = resolve_uri(source), resolve_uri(target)
            filesystem.create_dir(posixpath.dirname(dst))
            for path, new_path in (
                (_checksum_path(src), _checksum_path(dst)),
                (src, dst),
            ):
                if filesystem.get_file_info(path).is_file:
                    filesystem.move(path, new_path)
            if not filesystem.get_file_info(dst).is_file:
                raise FileNotFoundError(
                    f"{source} is gone and has not arrived at {target}"
                )
        yield batch


def _lines(uri: str, codec: str | None, start: int, stop: int) -> Iterator[pa.Array]:
    filesystem, path = resolve_uri(uri)
    raw = filesystem.open_input_file(path)
    if compression := _detect_compression(raw, path) if codec == "detect" else codec:
        raw = pa.CompressedInputStream(raw, compression)
    with io.BufferedReader(raw) as stream:
        if start:
            stream.seek(start - 1)
            start += len(stream.readline()) - 1
        remaining = sys.maxsize if codec else stop - start
        while remaining > 0 and (block := stream.read(min(BLOCK_BYTES, remaining))):
            if not block.endswith(b"\n"):
                block += stream.readline()
            remaining -= len(block)
            yield pc.split_pattern(
                pa.array([block.removesuffix(b"\n")]), b"\n"
            ).flatten()


def _batch_lines_with_source(source_file: str, lines: pa.Array) -> RecordBatches:
    """Yield a block's lines as :data:`LINES` batches that share one ``source_file`` array.

    A block can hold millions of short lines, so a file name per line would multiply memory usage.
    """
    file_names = pa.repeat(source_file, min(len(lines), LINES_PER_BATCH))
    for offset in range(0, len(lines), LINES_PER_BATCH):
        chunk = lines.slice(offset, LINES_PER_BATCH)
        faults = pa.nulls(len(chunk), "string")
        yield pa.record_batch([file_names[: len(chunk)], chunk, faults], schema=LINES)


def _detect_compression(file: pa.NativeFile, path: str) -> str | None:
    """Detect the compression codec from a file's magic bytes, returning None for plain text."""
    header = file.read(4)
    file.seek(0)
    codec = next(
        (name for magic, name in _MAGIC.items() if header.startswith(magic)), None
    )
    if not codec and b"\0" in header:
        raise OSError(
            f"{posixpath.basename(path)} is neither text nor compressed in a known way"
        )
    return codec


def _digest(uri: str, copy_to: pa.NativeFile | None = None) -> tuple[str, int]:
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return _hash(iter(partial(stream.read, BLOCK_BYTES), b""), copy_to)


def _hash(
    blocks: Iterable[bytes], copy_to: pa.NativeFile | None = None
) -> tuple[str, int]:
    md5, size = hashlib.md5(usedforsecurity=False), 0
    for block in blocks:
        md5.update(block)
        size += len(block)
        if copy_to:
            copy_to.write(block)
    return md5.hexdigest(), size


def _read_range_blocks(uri: str, start: int, size: int) -> Iterator[bytes]:
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        stop = min(start + size, file.size())
        for offset in range(start, stop, BLOCK_BYTES):
            yield file.read_at(min(BLOCK_BYTES, stop - offset), offset)


def _read_verified_blocks(ranges: Iterable[tuple]) -> Iterator[bytes]:
    for *_, uri, start, size, expected_md5 in ranges:
        md5 = hashlib.md5(usedforsecurity=False)
        for block in _read_range_blocks(uri, start, size):
            md5.update(block)
            yield block
        if md5.hexdigest() != expected_md5:
            raise OSError(
                f"{uri} has changed from byte {start} on since it was checked"
            )


def _copy(source: str, target: str) -> tuple[str, int]:
    return _write_verified(target, partial(_digest, source), source)


def _write_verified(target: str, write_fn: Callable, source: str) -> tuple[str, int]:
    """Write a temporary file, verify its checksum and size, and rename it to ``target``.

    ``write_fn`` takes an output stream and returns the digest and size of the data it wrote.
    """
    task_context = TaskContext.get()
    suffix = f".{task_context.attemptNumber() if task_context else 0}._COPYING_"
    filesystem, path = resolve_uri(target)
    filesystem.create_dir(posixpath.dirname(path))
    stream = filesystem.open_output_stream(path + suffix, compression=None)
    try:
        with stream:
            expected = write_fn(stream)
        if _digest(target + suffix) != expected:
            raise OSError(
                f"the copy of {source} differs from it, so {target} stays as it was"
            )
        filesystem.move(path + suffix, path)
    except OSError:
        filesystem.delete_file(path + suffix)
        raise
    return expected


def _checksum_path(path: str) -> str:
    """Return the path of Hadoop's ``.crc`` sidecar for a file on a mounted file system."""
    directory, name = posixpath.split(path)
    return f"{directory}/.{name}.crc"


cloudpickle.register_pickle_by_value(sys.modules[__name__])
