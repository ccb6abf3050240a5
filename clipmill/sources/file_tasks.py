"""Executor-side code for the ``files`` module, run as ``mapInArrow`` functions."""

from __future__ import annotations

import codecs
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from clipmill.sources.json_arrays import array_elements

Batches = Iterator[pa.RecordBatch]

MAX_NAME_BYTES = 255
# Unsafe paths are percent-encoded, split into short segments and stored under this folder.
ESCAPED_PATH_MARKER = "/%escaped"
NAME_CONTINUATION = "/-"
ESCAPED_NAME_LENGTH = 200
TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.tmp")

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
BATCH_ROWS = 10_000

# Folders have a null ``size``. ``modified`` is in milliseconds since the epoch.
LISTING_SCHEMA = pa.schema(
    {"stored_path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
PARTS_SCHEMA = pa.schema({"first_pos": pa.int32(), "elements": pa.list_(pa.binary())})
ELEMENTS_SCHEMA = pa.schema(
    {"pos": pa.int32(), "objects_before": pa.int64(), "content": pa.string()}
)
TEXTS_SCHEMA = pa.schema({"piece": pa.int32(), "content": pa.string()})
PIECES_SCHEMA = pa.schema(
    {"file_path": pa.string(), "block": pa.int32(), "piece": pa.string()}
)


class Framing(NamedTuple):
    """The delimiters written before, between and after a file's records."""

    opening: bytes
    separator: bytes
    closing: bytes

    def around(self, parts: Iterable[Iterable[bytes]]) -> Iterator[bytes]:
        yield self.opening
        for index, chunks in enumerate(parts):
            yield self.separator if index else b""
            yield from chunks
        yield self.closing


class Folder:
    """A folder on any Arrow-supported file system. Paths within it start with a slash."""

    def __init__(self, uri: str) -> None:
        self.system, self.root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

    def read(self, path: str) -> Iterator[bytes]:
        with self.system.open_input_file(self.root + path) as source:
            for offset in range(0, source.size(), CHUNK_BYTES):
                yield source.read(min(CHUNK_BYTES, source.size() - offset))

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temp file and rename it, so a failed task leaves no partial output."""
        parent = (self.root + path).rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
        self.system.create_dir(parent)
        with self.system.open_output_stream(temp_path, compression=None) as output:
            output.writelines(filter(len, chunks))
        self.system.move(temp_path, self.root + path)

    def entries(self, path: str, recursive: bool) -> list[tuple]:
        """List a folder as ``LISTING_SCHEMA`` rows, excluding temp files created by ``write``."""
        selector = fs.FileSelector(
            self.root + path, allow_not_found=True, recursive=recursive
        )
        file_infos = self.system.get_file_info(selector)
        committed = (
            info
            for info in file_infos
            if not TEMP_FILE_PATTERN.fullmatch(info.base_name)
        )
        return list(map(self._entry, committed))

    def entry(self, path: str) -> tuple:
        return self._entry(self.system.get_file_info(self.root + path))

    def _entry(self, info: fs.FileInfo) -> tuple:
        return info.path[len(self.root) :], info.size, (info.mtime_ns or 0) // 10**6


# Reads the file for a listing entry and yields (size in bytes, row) pairs.
Reader = Callable[[Folder, tuple], Iterator[tuple[int, tuple]]]


def stored_path(file_path: str) -> str:
    """Return a file's storage path under the root. Safe paths are returned unchanged.

    Paths come from input data. The whole path is escaped if it is relative, could traverse outside
    the root, or contains a segment that file systems reject.
    """
    segments = file_path.split("/")[1:]
    unsafe = re.search(
        rf"^[^/]|^{ESCAPED_PATH_MARKER}/|/\.{{0,2}}(/|$)|[\x00:]", file_path
    )
    if (
        segments
        and not unsafe
        and all(len(segment.encode()) <= MAX_NAME_BYTES for segment in segments)
    ):
        return file_path
    encoded_path = quote(file_path, safe="")
    end_offsets = reversed(range(len(encoded_path), 0, -ESCAPED_NAME_LENGTH))
    encoded_segments = (
        encoded_path[max(end - ESCAPED_NAME_LENGTH, 0) : end] for end in end_offsets
    )
    return NAME_CONTINUATION.join([ESCAPED_PATH_MARKER, *encoded_segments])


def list_folders(listing: Batches, root: str, recursive: bool) -> Batches:
    """Expand each folder in a listing into its entries, descending while there is one subfolder."""
    folder = Folder(root)
    for batch in listing:
        yield batch.filter(batch["size"].is_valid()).cast(LISTING_SCHEMA)
        for path in batch.filter(batch["size"].is_null())["stored_path"].to_pylist():
            subfolders = [(path, None, 0)]
            while len(subfolders) == 1:
                entries = folder.entries(subfolders[0][0], recursive)
                subfolders = [
                    entry for entry in entries if entry[1] is None and not recursive
                ]
                yield from _to_record_batches(
                    [entry for entry in entries if entry[1] is not None], LISTING_SCHEMA
                )
            yield from _to_record_batches(subfolders, LISTING_SCHEMA)


def array_parts(
    folder: Folder, entry: tuple, part_bytes: int
) -> Iterator[tuple[int, tuple]]:
    """Split a file's unvalidated array elements into ``PARTS_SCHEMA`` rows of about ``part_bytes``.

    Always yields at least one part.
    """
    first_pos, elements, buffered_bytes = 0, [], 0
    for element in array_elements(folder.read(entry[0])):
        if buffered_bytes >= part_bytes:
            yield buffered_bytes, (first_pos, elements)
            first_pos = first_pos + len(elements)
            elements = []
            buffered_bytes = 0
        elements.append(element)
        buffered_bytes += len(element) + 1
    yield buffered_bytes, (first_pos, elements)


def checked_elements(folder: Folder, entry: tuple) -> Iterator[tuple[int, tuple]]:
    """Yield ``ELEMENTS_SCHEMA`` rows from a file already validated as a JSON array.

    Raises ``OSError`` if the file changed after it was listed, as the validation no longer holds.
    """
    object_count = 0
    for pos, element in enumerate(array_elements(folder.read(entry[0]))):
        yield len(element), (pos, object_count, element)
        object_count += element.startswith(b"{")
    if folder.entry(entry[0]) != entry:
        raise OSError(f"{entry[0]} changed while it was being read")


def text_pieces(folder: Folder, entry: tuple) -> Iterator[tuple[int, tuple]]:
    """Yield one ``TEXTS_SCHEMA`` row per file chunk (at least one), escaping invalid UTF-8."""
    chunks = codecs.iterdecode(folder.read(entry[0]), "utf-8", "backslashreplace")
    first_chunk = next(chunks, "")
    yield len(first_chunk), (0, first_chunk)
    yield from ((len(chunk), (index, chunk)) for index, chunk in enumerate(chunks, 1))


def read_files(
    listing: Batches, root: str, reader: Reader, schema: pa.Schema
) -> Batches:
    """Read each listed file with ``reader``, prepending its listing columns to every result row."""
    folder = Folder(root)

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        columns = [
            *batch.take(row_indices).columns,
            *map(pa.array, zip(*results), schema.types),
        ]
        return pa.record_batch(columns, names=[*batch.schema.names, *schema.names])

    for batch in listing:
        row_indices, results, buffered_bytes = [], [], 0
        for row_index, entry in enumerate(
            _iter_rows([batch.select(LISTING_SCHEMA.names)])
        ):
            for size, result in reader(folder, entry):
                row_indices.append(row_index)
                results.append(result)
                buffered_bytes += size
                if buffered_bytes >= BATCH_BYTES or len(row_indices) == BATCH_ROWS:
                    yield build_batch(batch, row_indices, results)
                    row_indices, results, buffered_bytes = [], [], 0
        if row_indices:
            yield build_batch(batch, row_indices, results)


def write_files(files: Batches, root: str) -> Batches:
    """Write one file per (file_path, content) row."""
    folder = Folder(root)
    for file_path, content in _iter_rows(files):
        folder.write(stored_path(file_path), [content])
    return iter(())


def write_records(
    records: Batches, framing: Framing, root: str, piece_root: str
) -> Batches:
    """Write sorted (file_path, block, record) rows to files.

    A block with a negative number holds an entire file and is written directly. Any other block is
    written to an intermediate piece file, whose path is yielded for ``concatenate_pieces``.
    """
    folder = Folder(root)
    piece_folder = Folder(piece_root)
    for (file_path, block), runs in groupby(
        _concatenate_block_records(records, framing.separator), itemgetter(0, 1)
    ):
        parts = ([content] for *_, content in runs)
        if block < 0:
            folder.write(stored_path(file_path), framing.around(parts))
        else:
            piece_path = f"/{uuid.uuid4().hex}"
            piece_folder.write(
                piece_path, Framing(b"", framing.separator, b"").around(parts)
            )
            yield pa.record_batch(
                [[file_path], [block], [piece_path]], schema=PIECES_SCHEMA
            )


def concatenate_pieces(
    pieces: Batches, framing: Framing, root: str, piece_root: str
) -> Batches:
    """Concatenate piece files into their target files from sorted (file_path, block, piece) rows."""
    folder = Folder(root)
    piece_folder = Folder(piece_root)
    for file_path, rows in groupby(_iter_rows(pieces), itemgetter(0)):
        parts = (piece_folder.read(piece_path) for *_, piece_path in rows)
        folder.write(stored_path(file_path), framing.around(parts))
    return iter(())


def _to_record_batches(rows: list[tuple], schema: pa.Schema) -> Batches:
    for start in range(0, len(rows), BATCH_ROWS):
        yield pa.record_batch(
            list(zip(*rows[start : start + BATCH_ROWS])), schema=schema
        )


def _concatenate_block_records(
    records: Batches, separator: bytes
) -> Iterator[tuple[str, int, bytes]]:
    """Concatenate consecutive records with the same file path and block within each batch."""
    for batch in records:
        paths, blocks, contents = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        offsets = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
        runs = pa.ListArray.from_arrays([*offsets, len(batch)], contents)
        joined = pc.binary_join(runs, pa.scalar(separator, contents.type))
        yield from zip(
            *(
                c.to_pylist()
                for c in (paths.take(offsets), blocks.take(offsets), joined)
            )
        )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
