"""Executor-side streaming file I/O for shared mounts, HDFS and object stores."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    if path.startswith("file:") or not re.match(r"[\w+.-]+:/", path):
        return LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads, without decompressing it."""
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never expose partial output."""
    fs, fs_path = resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        fs.move(temp_path, fs_path)
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


@contextmanager
def private_folder(parent: str) -> Iterator[tuple[FileSystem, str]]:
    """Create a temporary folder for a single task attempt and delete it on exit."""
    fs, fs_path = resolve_filesystem(f"{parent}/task-{uuid.uuid4().hex}")
    fs.create_dir(fs_path)
    try:
        yield fs, fs_path
    finally:
        fs.delete_dir(fs_path)
