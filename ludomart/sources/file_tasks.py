"""Byte-exact file I/O, as Spark's text writer appends newlines and its readers skip empty files."""

import hashlib
import io
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Task = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_CHUNK_BYTES = 1 << 20
_BATCH_ROWS = 4096
_BLANK_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
_FILE_METADATA_TYPE = pa.struct(
    {"size_bytes": pa.int64(), "actual_sha256": pa.utf8(), "header": pa.utf8()}
)

# File names that Spark ignores as marker or in-progress files.
_HIDDEN_FILE_PATTERN = re.compile(r"[._].*|.*\._COPYING_")


def make_list_task(uri: str) -> Task:
    """Build a task that lists `name` and `modified` (epoch seconds) for files Spark would read."""

    def list_files(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(uri)
        entries = [path_info] if (path_info := fs.get_file_info(path)).is_file else None
        files = (
            {"name": entry.base_name, "modified": entry.mtime_ns // 10**9}
            for entry in entries or fs.get_file_info(FileSelector(path))
            if entry.is_file and not _HIDDEN_FILE_PATTERN.fullmatch(entry.base_name)
        )
        yield from _to_record_batches(files)

    return list_files


def make_write_task(folder_uri: str) -> Task:
    """Build a task that writes (`name`, `content`) rows as files, visible only once complete."""

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = open_folder(folder_uri)
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                temp_path = f"{folder}/.draft-{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{folder}/{name}")
            yield batch.select(["name"])

    return write_files


def make_inspect_task(uri: str) -> Task:
    """Build a task that adds the size, SHA-256 digest and header line of the file in `name`."""

    def inspect_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = _make_opener(uri)
        for batch in batches:
            metadata_rows = [
                _inspect_stream(open_file(name), name)
                for name in batch["name"].to_pylist()
            ]
            metadata = pa.RecordBatch.from_struct_array(
                pa.array(metadata_rows, _FILE_METADATA_TYPE)
            )
            column_names = batch.column_names + metadata.column_names
            yield pa.record_batch(batch.columns + metadata.columns, column_names)

    return inspect_files


def make_read_lines_task(uri: str) -> Task:
    """Build a task that reads the records of each named file as `file_id`, `line_no` and `line`."""

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        open_file = _make_opener(uri)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with _as_text(open_file(file["name"]), file["name"]) as text:
                for line_no, line in islice(_iter_nonblank_lines(text), 1, None):
                    yield {"file_id": file["file_id"], "line_no": line_no, "line": line}

    return lambda batches: _to_record_batches(iter_records(batches))


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark folder URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _make_opener(uri: str) -> Callable[[str], pa.NativeFile]:
    fs, path = open_folder(uri)
    folder = path.rpartition("/")[0] if fs.get_file_info(path).is_file else path
    return lambda name: fs.open_input_stream(f"{folder}/{name}", compression=None)


class _HashingReader(io.RawIOBase):
    """A stream wrapper that tracks the size and SHA-256 digest of the data read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.size = 0
        self.digest = hashlib.sha256()

    def readable(self) -> bool:
        return True

    def read(self, size: int = _CHUNK_BYTES) -> bytes:
        data = self._stream.read(size)
        self.size += len(data)
        self.digest.update(data)
        return data


def _inspect_stream(stream: pa.NativeFile, name: str) -> tuple[int, str, str | None]:
    reader = _HashingReader(stream)
    with stream, _as_text(pa.PythonFile(reader, "r"), name) as text:
        _, header = next(_iter_nonblank_lines(text), (0, None))
        while reader.read():
            pass
    return reader.size, reader.digest.hexdigest(), header


def _as_text(stream: pa.NativeFile, name: str) -> io.TextIOWrapper:
    codec = _CODECS.get(name.rpartition(".")[2])
    decompressed = pa.CompressedInputStream(stream, codec) if codec else stream
    return io.TextIOWrapper(decompressed, "utf-8-sig", errors="replace")


def _iter_nonblank_lines(text: io.TextIOWrapper) -> Iterator[tuple[int, str]]:
    return (
        (n, line.rstrip("\n"))
        for n, line in enumerate(text, 1)
        if line.strip(_BLANK_CHARS)
    )


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch)
