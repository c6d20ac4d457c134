"""Executor-side file I/O over Arrow batches.

This module imports nothing from the package and is serialized with each task, so executors need only PyArrow.
"""

import codecs
import gzip
import io
import posixpath
import re
import sys
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_LEVEL = 3
READ_BYTES = 1 << 20
ENTRIES_PER_BATCH = 10_000
ROWS_PER_REWRITE = 16_384
GZIP_MAGIC = b"\x1f\x8b"
# Magic bytes of the .<name>.crc checksum files that Hadoop writes alongside local files.
CHECKSUM_MAGIC = b"crc\0"
BYTES_PER_CHECKSUM = 512
DRAFT_NAME = re.compile(r"\.[0-9a-f]{32}\.draft")
# Object keys that Spark's reader skips or fails on.
REFUSED_KEY = re.compile(r"(?:^|/)[._]|[:\\\x00-\x1f]|\._COPYING_\Z")
# Spark infers the compression codec from these suffixes, regardless of file content.
CODEC_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
    ".passthrough",
)

ENTRY = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
FINDINGS = pa.schema(
    {
        "fault": pa.string(),
        "is_gzip": pa.bool_(),
        "ordinary": pa.bool_(),
        "stored_bytes": pa.int64(),
    }
)


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and folder path."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", root, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, base_path.rstrip("/") + path


def pack_pieces(
    batches: Iterable[pa.RecordBatch], tallies: list[str]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive rows of the same file and block into a byte chunk, summing the ``tallies`` columns."""
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, blocks = batch["path"], batch["block"]
        is_boundary = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        starts = np.append(
            0, np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1
        )
        runs = pa.ListArray.from_arrays(
            np.append(starts, batch.num_rows), batch["text"]
        )
        texts = pc.binary_join(runs, pa.scalar(b"", batch["text"].type)).to_pylist()
        data = [
            gzip.compress(text, GZIP_LEVEL, mtime=0) if text and compressed else text
            for text, compressed in zip(
                texts, batch["compressed"].take(starts).to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "path": paths.take(starts),
                **{
                    name: np.add.reduceat(batch[name].to_numpy(), starts)
                    for name in tallies
                },
                "position": batch["position"].take(starts),
                "data": pa.array(data, batch["text"].type),
            }
        )


def write_pieces(
    batches: Iterable[pa.RecordBatch], root: str, tallies: list[str], skip_empty: bool
) -> Iterator[pa.RecordBatch]:
    """Stream sorted chunks to their files and yield per-file totals. A ``withheld`` chunk must sort first."""
    filesystem, folder = open_root(root)
    chunks = chain.from_iterable(batch.to_pylist() for batch in batches)
    for path, file_chunks in groupby(chunks, key=lambda chunk: chunk["path"]):
        first_chunk = next(file_chunks)
        totals = dict.fromkeys(tallies, 0)
        payloads = filter(
            None, _iter_with_totals(chain([first_chunk], file_chunks), totals)
        )
        first_payload = next(payloads, b"")
        if not first_chunk["withheld"] and (first_payload or not skip_empty):
            _write_atomically(
                filesystem,
                folder,
                first_chunk["name"],
                first_chunk["compressed"],
                chain([first_payload], payloads),
            )
        # Exhaust the iterator so that totals are complete even when the file is not written.
        deque(payloads, maxlen=0)
        yield pa.RecordBatch.from_pylist([{"path": path, **totals}])


def _iter_with_totals(
    chunks: Iterable[dict], totals: dict[str, int]
) -> Iterator[bytes]:
    for chunk in chunks:
        for name in totals:
            totals[name] += chunk[name]
        yield chunk["data"]


@contextmanager
def replacing(
    filesystem: fs.FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it, so readers and retried tasks never see a partial file."""
    if ".." in name.split("/"):
        raise ValueError(f"file name {name!r} leaves the target folder")
    target_path = f"{folder}/{name}"
    temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(posixpath.dirname(target_path))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def _write_atomically(
    filesystem: fs.FileSystem,
    folder: str,
    name: str,
    compressed: bool,
    data: Iterable[bytes],
) -> None:
    with replacing(filesystem, folder, name) as stream:
        for chunk in data:
            stream.write(chunk)
        if not stream.tell() and compressed:
            stream.write(gzip.compress(b"", mtime=0))


def filter_parquet(
    batches: Iterable[pa.RecordBatch], root: str, column: str
) -> Iterator[pa.RecordBatch]:
    """Rewrite the Parquet file at each ``path``, dropping rows whose ``column`` value is in ``unwanted``.

    Rows are matched by value rather than position, so the rewrite is idempotent and safe to retry.
    """
    filesystem, folder = open_root(root)
    for batch in batches:
        for path, delete_keys in zip(batch["path"].to_pylist(), batch["unwanted"]):
            with (
                _refreshing_checksums(filesystem, folder, path),
                replacing(filesystem, folder, path) as output_file,
                filesystem.open_input_file(f"{folder}/{path}") as input_file,
            ):
                source = pq.ParquetFile(
                    input_file, buffer_size=READ_BYTES, coerce_int96_timestamp_unit="us"
                )
                uses_int96 = any(
                    leaf.physical_type == "INT96" for leaf in source.schema
                )
                with pq.ParquetWriter(
                    output_file,
                    source.schema_arrow,
                    use_deprecated_int96_timestamps=uses_int96,
                ) as writer:
                    for rows in source.iter_batches(
                        ROWS_PER_REWRITE, use_threads=False
                    ):
                        # Hash only values present in this batch, however many keys there are to delete.
                        matched_keys = delete_keys.values.filter(
                            pc.is_in(delete_keys.values, rows[column])
                        )
                        writer.write_batch(
                            rows.filter(pc.invert(pc.is_in(rows[column], matched_keys)))
                        )
        yield batch.select(["path"])


@contextmanager
def _refreshing_checksums(
    filesystem: fs.FileSystem, folder: str, path: str
) -> Iterator[None]:
    """Recompute any Hadoop checksum file after a rewrite. It is empty in the meantime, which Hadoop accepts."""
    checksum_path = posixpath.join(
        posixpath.dirname(path), f".{posixpath.basename(path)}.crc"
    )
    if not filesystem.get_file_info(f"{folder}/{checksum_path}").is_file:
        yield
        return
    _write_atomically(filesystem, folder, checksum_path, False, ())
    yield
    with filesystem.open_input_file(f"{folder}/{path}") as input_file:
        chunks = iter(
            partial(io.BufferedReader(input_file, READ_BYTES).read, BYTES_PER_CHECKSUM),
            b"",
        )
        encoded_values = (
            value.to_bytes(4)
            for value in chain([BYTES_PER_CHECKSUM], map(zlib.crc32, chunks))
        )
        _write_atomically(
            filesystem,
            folder,
            checksum_path,
            False,
            [CHECKSUM_MAGIC, b"".join(encoded_values)],
        )


def list_folders(
    batches: Iterable[pa.RecordBatch], root: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Recursively list the files under each ``path``. Subfolders past the task's ``budget`` are returned unvisited."""
    filesystem, base_path = open_root(root)

    def iter_entries() -> Iterator[tuple]:
        pending_folders = deque(
            chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        )
        n_subfolders = 0
        while pending_folders:
            folder = pending_folders.popleft()
            for info in filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            ):
                name = info.path.rpartition("/")[2]
                if info.type == fs.FileType.Directory:
                    n_subfolders += 1
                    if n_subfolders <= budget:
                        pending_folders.append(f"{folder}{name}/")
                    else:
                        yield f"{folder}{name}/", None, None, True
                elif info.is_file and not _is_temp_or_checksum_file(
                    filesystem, info.path, name
                ):
                    yield folder + name, info.mtime_ns // 1000, info.size, False

    for rows in batched(iter_entries(), ENTRIES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=ENTRY)


def _is_temp_or_checksum_file(
    filesystem: fs.FileSystem, location: str, name: str
) -> bool:
    """Detect this module's temporary files and Hadoop checksum files, the only files excluded from listings."""
    if name.startswith(".") and name.endswith(".crc"):
        with filesystem.open_input_stream(location, compression=None) as stream:
            return stream.read(len(CHECKSUM_MAGIC)) == CHECKSUM_MAGIC
    return bool(DRAFT_NAME.fullmatch(name))


@contextmanager
def _open_decompressed(
    filesystem: fs.FileSystem, location: str
) -> Iterator[tuple[io.IOBase, bool, int]]:
    """Yield ``(stream, is_gzip, stored_size)``, decompressing the file if it starts with the gzip magic bytes."""
    with filesystem.open_input_file(location) as input_file:
        is_gzip = input_file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        input_file.seek(0)
        buffered = io.BufferedReader(input_file, READ_BYTES)
        yield (
            gzip.GzipFile(fileobj=buffered, mode="rb") if is_gzip else buffered
        ), is_gzip, input_file.size()


def inspect_files(
    batches: Iterable[pa.RecordBatch], root: str, as_gzip: bool
) -> Iterator[pa.RecordBatch]:
    """Append the :data:`FINDINGS` columns for each ``path``. ``ordinary`` marks files that Spark reads correctly.

    With ``as_gzip``, each file must be gzip and is fully decompressed; otherwise only its first bytes are read.
    Potentially transient I/O errors propagate so that the task is retried.
    """
    filesystem, folder = open_root(root)
    for batch in batches:
        paths = batch["path"].to_pylist()
        results = [
            (
                {}
                if path.endswith("/")
                else _inspect_file(filesystem, folder, path, as_gzip)
            )
            for path in paths
        ]
        findings = pa.RecordBatch.from_pylist(results, FINDINGS)
        yield pa.record_batch(
            [*batch.columns, *findings.columns], [*batch.schema.names, *FINDINGS.names]
        )


def _inspect_file(
    filesystem: fs.FileSystem, folder: str, path: str, as_gzip: bool
) -> dict:
    try:
        with _open_decompressed(filesystem, f"{folder}/{path}") as (
            stream,
            is_gzip,
            size,
        ):
            if not size:
                return {"fault": "zero_bytes"}
            if as_gzip and not is_gzip:
                return {"fault": "bad_gzip"}
            # Spark would strip a byte order mark (BOM).
            has_bom = stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            while as_gzip and stream.read(READ_BYTES):
                pass
    except FileNotFoundError:
        return {"fault": "missing"}
    except (gzip.BadGzipFile, EOFError, zlib.error):
        return {"fault": "bad_gzip"}
    suffix_matches_codec = (
        path.endswith(".gz") if is_gzip else not path.lower().endswith(CODEC_SUFFIXES)
    )
    is_spark_readable = (
        suffix_matches_codec and not has_bom and not REFUSED_KEY.search(path)
    )
    return {"is_gzip": is_gzip, "ordinary": is_spark_readable, "stored_bytes": size}


def read_lines(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Stream the file at each ``path`` as a single split. As in Spark, lines end at LF, CR or CRLF."""
    filesystem, folder = open_root(root)
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with _open_decompressed(filesystem, f"{folder}/{path}") as (stream, _, _):
            reader, n_read = io.TextIOWrapper(stream, "utf-8", "replace"), 0
            while lines := reader.readlines(READ_BYTES):
                yield pa.record_batch(
                    {
                        "path": pa.repeat(path, len(lines)),
                        "split": np.zeros(len(lines), np.int64),
                        "position": np.arange(n_read, n_read + len(lines)),
                        "line": pc.ascii_rtrim(pa.array(lines), "\n"),
                    }
                )
                n_read += len(lines)
