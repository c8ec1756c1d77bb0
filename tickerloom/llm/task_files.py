"""Direct file I/O from Spark tasks, using a folder shared by all executors."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tickerloom.sources import folders

# Maps Hadoop URI schemes to their Arrow equivalents for the file systems that Arrow supports.
ARROW_SCHEMES = {name: name for name in ("file", "hdfs", "s3", "gs", "abfs", "abfss")}
ARROW_SCHEMES |= {"s3a": "s3", "s3n": "s3"}
GLOB_SUFFIX_PATTERN = r"/[^/]*[*?\[{].*"
BUFFER_BYTES = 1 << 20


def resolve_direct_uri(spark: SparkSession, path: str) -> str | None:
    """Resolve a path or glob to a URI that tasks can open, or None if it requires Spark's readers.

    Mount tables such as `viewfs://` are resolved to the underlying file system.
    """
    uri = folders.get_qualified_uri(spark, path)
    if _scheme(uri) not in ARROW_SCHEMES:
        base_uri = re.sub(GLOB_SUFFIX_PATTERN, "", uri)
        uri = folders.resolve_uri(spark, f"{base_uri}/").rstrip("/") + uri.removeprefix(
            base_uri
        )
    return uri if _scheme(uri) in ARROW_SCHEMES else None


def require_direct_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a folder with `resolve_direct_uri`, raising ValueError if tasks can't open it."""
    if (uri := resolve_direct_uri(spark, folder)) is None:
        raise ValueError(
            f"tasks can't open {folder}; use one of {', '.join(ARROW_SCHEMES)}"
        )
    return uri


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its direct URI. Raise if it is non-empty; never clear it."""
    folders.make_folder(spark, folder)
    if folders.entry_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return require_direct_uri(spark, folder)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the URI of a unique temporary folder in `parent`, deleting only that folder on exit."""
    folder = create_output_folder(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        filesystem, path = _resolve_filesystem(folder)
        filesystem.delete_dir(path)


@contextmanager
def publish(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` on success.

    A failed attempt leaves at most a hidden temporary file, and a retry overwrites earlier output.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> io.BufferedReader:
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)


def memory_map_file(uri: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if locally mounted and read into memory otherwise."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        return source.read_buffer()


def _scheme(uri: str) -> str:
    return uri.partition(":")[0]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}")
