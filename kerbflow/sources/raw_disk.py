"""Executor-side access to a raw folder: resolving paths and listing, reading and writing files.

Spark's readers skip empty files and fail on some names, and its writers generate their own names,
so tasks use PyArrow's file systems instead. Paths are bytes here, since names need not be UTF-8.

A file's logical path, `file_path`, is its path in the collector's store. Its physical path,
`stored_as`, is one of:

- the logical path itself, by default;
- the overflow shard `FOLDER/_shelves/000/001/NAME`, once its folder is full;
- `_aliased/.../DIGEST`, if the logical path is unusable. A `DIGEST.name` sidecar stores that path.

Every file's logical path can therefore be recovered from the raw folder alone.
"""

import os
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

# File systems limit names to 255 bytes; object stores limit paths to 1,024, including the root.
_MAX_NAME_LENGTH = 255
_MAX_PATH_LENGTH = 768
_SHELF_PATTERN = re.compile(rb"/_shelves/\d+/\d+(?=/[^/]+\Z)")
_ALIASED, _REAL_NAME = b"_aliased", b".name"
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**22

# File size and modification time in nanoseconds. Both are None when unknown.
FileStats = tuple[int | None, int | None]


def _is_safe_path(file_path: bytes) -> bool:
    """Return whether a path is valid, stays inside the root and avoids reserved names."""
    return (
        len(file_path) <= _MAX_PATH_LENGTH
        and not file_path.startswith(b"_")
        and b"\0" not in file_path
        and all(
            len(segment) <= _MAX_NAME_LENGTH
            and segment not in (b"", b".", b"..", b"_shelves")
            for segment in file_path.split(b"/")
        )
    )


def alias_folder(top_folder: bytes) -> bytes:
    """Return the location for files in `top_folder` that can't be stored at their logical path."""
    return b"%s/%s" % (_ALIASED, sha256(top_folder).hexdigest()[:16].encode())


def storage_folders(top_folder: bytes) -> list[bytes]:
    """Return the physical folders that store a top-level folder's files."""
    return [
        alias_folder(top_folder),
        *([top_folder] if _is_safe_path(top_folder) else []),
    ]


class RawDisk:
    """File access using paths relative to a fully qualified root."""

    def __init__(self, root: str) -> None:
        scheme, _, location = root.partition(":")
        if scheme == "file":
            self.files = fs.LocalFileSystem()
            base = "/" + location.strip("/")
        else:
            uri = f"{scheme.replace('s3a', 's3')}:{quote(location, safe='/:@')}"
            self.files, base = fs.FileSystem.from_uri(uri)
        self.base = base.encode() + b"/"
        self._made = set()
        self._unfinished = self.base + b"_incoming/" + uuid.uuid4().hex.encode()

    def open(self, stored_as: bytes) -> pa.NativeFile:
        """Open a file for reading."""
        return self.files.open_input_file(self.base + stored_as)

    def read(self, stored_as: bytes) -> bytes | None:
        """Return a file's contents, or None if it doesn't exist."""
        with suppress(FileNotFoundError), self.open(stored_as) as file:
            return file.read()
        return None

    def measure(self, stored_as: bytes) -> FileStats:
        """Return a file's size and modification time."""
        info = self.files.get_file_info(self.base + stored_as)
        return info.size, info.mtime_ns

    def hold(
        self, file_path: bytes, body: bytes, shard: int, stored_as: bytes | None
    ) -> bytes:
        """Write a file and return its physical path, reusing `stored_as` if it already has one."""
        folder, name = posixpath.split(file_path)
        shard_path = b"%s/_shelves/%03d/%03d/%s" % (folder, *divmod(shard, 1000), name)
        if _is_safe_path(file_path):
            # An object store can contain both `a` and `a/b`, but a file system can't.
            with suppress(OSError):
                return self._write(
                    stored_as or (shard_path if shard else file_path), body
                )
        digest = sha256(file_path).hexdigest().encode()
        alias_path = b"/".join(
            [alias_folder(file_path.partition(b"/")[0]), digest[:3], digest]
        )
        self._write(alias_path + _REAL_NAME, file_path)
        return self._write(alias_path, body)

    def entries(self, folder: bytes) -> Iterator[tuple[bytes, bool, FileStats | None]]:
        """Yield (path, is_folder, stats) per direct child, with stats only if the listing has them."""
        full_path = self.base + folder
        prefix_len = len(self.base)
        if not isinstance(self.files, fs.LocalFileSystem):
            for info in self.files.get_file_info(
                fs.FileSelector(full_path, allow_not_found=True)
            ):
                yield info.path.encode()[prefix_len:], not info.is_file, (
                    info.size,
                    info.mtime_ns,
                )
        elif os.path.isdir(full_path):
            with os.scandir(full_path) as listing:
                files_and_dirs = (
                    entry for entry in listing if entry.is_file() or entry.is_dir()
                )
                yield from (
                    (entry.path[prefix_len:], entry.is_dir(), None)
                    for entry in files_and_dirs
                )

    def survey(self, folder: bytes, entry_budget: int) -> Iterator[tuple]:
        """Walk a folder breadth-first, yielding each file's `file_path`, `stored_as` and stats.

        Work beyond `entry_budget` entries is deferred to the caller: the current folder's remaining
        files are yielded without fetching stats, and unvisited folders without a `file_path`.
        """
        pending_folders = deque([folder])
        while pending_folders and entry_budget > 0:
            for stored_as, is_folder, stats in self.entries(pending_folders.popleft()):
                entry_budget -= 1
                if is_folder:
                    pending_folders.append(stored_as)
                elif (file_path := self._path_of(stored_as)) is not None:
                    if stats is None:
                        stats = (
                            self.measure(stored_as)
                            if entry_budget >= 0
                            else (None, None)
                        )
                    yield file_path, stored_as, *stats
        yield from ((None, unvisited, None, None) for unvisited in pending_folders)

    def _path_of(self, stored_as: bytes) -> bytes | None:
        if not stored_as.startswith(_ALIASED):
            return _SHELF_PATTERN.sub(b"", stored_as)
        return (
            None
            if stored_as.endswith(_REAL_NAME)
            else self.read(stored_as + _REAL_NAME)
        )

    def _write(self, stored_as: bytes, body: bytes) -> bytes:
        """Write to a temporary file and rename it, so a failed task leaves no partial target."""
        target = self.base + stored_as
        for folder in {
            posixpath.dirname(path) for path in (self._unfinished, target)
        } - self._made:
            self.files.create_dir(folder)
            self._made.add(folder)
        with self.files.open_output_stream(
            self._unfinished, compression=None
        ) as stream:
            stream.write(body)
        self.files.move(self._unfinished, target)
        return stored_as


def map_with_disk(
    root: str,
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Flat-map `func(disk, *row)` over `df` into rows of `schema`, passing strings as bytes."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    input_schema, output_schema = (
        _to_binary_schema(fields) for fields in (df.schema, schema)
    )
    arrow_schema = to_arrow_schema(output_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        disk = RawDisk(root)
        buffer = []
        buffered_bytes = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(disk, *row.values()):
                buffer.append(result)
                buffered_bytes += sum(
                    len(value) for value in result if isinstance(value, bytes)
                )
                if buffered_bytes >= _BYTES_PER_BATCH or len(buffer) == _ROWS_PER_BATCH:
                    yield to_record_batch(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return _cast_to_schema(
        _cast_to_schema(df, input_schema).mapInArrow(process_partition, output_schema),
        schema,
    )


def _to_binary_schema(schema: StructType) -> StructType:
    types = (
        BinaryType() if field.dataType == StringType() else field.dataType
        for field in schema
    )
    return StructType(list(map(StructField, schema.names, types)))


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))
