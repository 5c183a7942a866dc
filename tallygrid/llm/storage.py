"""File writes and byte-range reads for Spark tasks, on any file system that PyArrow supports.

Each task attempt writes uniquely named files and returns the names as rows. Spark commits those
rows as a manifest table, so orphaned files from failed or duplicate attempts are never read.
"""

import posixpath
import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from tallygrid.sources import files
from tallygrid.sources.tables import TableFolder

MANIFEST_TABLE = "manifest"


def resolve_shared_folder(spark: SparkSession, path: str) -> TableFolder:
    """Return the folder with a fully qualified path, so Spark and PyArrow use the same location."""
    return TableFolder(spark, files.qualify_path(spark, path))


def attempt_file_name(partition_id: int, file_index: int, suffix: str) -> str:
    """Generate an output file name that is unique across task attempts."""
    return f"{partition_id:06d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access with ``read_at(length, offset)``."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, separator, remainder = uri.partition(":/")
    if not separator:
        return pyarrow.fs.LocalFileSystem(), posixpath.abspath(uri)
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        f"s3:/{remainder}" if scheme == "s3a" else uri
    )
