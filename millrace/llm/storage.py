"""Open files on shared storage from within a task, where the Hadoop client is unavailable."""

import posixpath
import re

import pyarrow as pa
from pyarrow import fs


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, file_path = _locate(path)
    return filesystem.open_input_file(file_path)


def open_memory_mapped(path: str) -> pa.NativeFile:
    """Memory-map a file on locally mounted storage; otherwise open it for reading."""
    filesystem, file_path = _locate(path)
    return (
        pa.memory_map(file_path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(file_path)
    )


def create_file(path: str) -> pa.NativeFile:
    filesystem, file_path = _locate(path)
    filesystem.create_dir(posixpath.dirname(file_path))
    return filesystem.open_output_stream(file_path, compression=None)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, ``s3a`` for S3) to a PyArrow filesystem and path."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    scheme, _, rest = path.partition("://")
    authority, _, relative_path = rest.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{relative_path}"
