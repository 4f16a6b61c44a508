"""Helpers for listing, renaming and small control file I/O on any file system that Spark supports."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

from townledger.execution import new_run_dir

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_QUALIFIED_PATH = re.compile(r"(?s)([a-z0-9]+):(?://([^/]*))?(.*)")

# Randomly named directories owned by this run. ``FileSystem.discard`` never deletes anything outside them.
_created_dirs: set[str] = set()


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including scheme and authority."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        self.make_folder(target.rpartition("/")[0])
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def read_text(self, path: str) -> str | None:
        """Read a small file as text, or return ``None`` if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._hadoop.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def write_once(self, path: str, text: str) -> bool:
        """Atomically create a small file if it does not exist. Exactly one concurrent writer gets ``True``.

        Requires either a rename that does not overwrite, as on HDFS, or hard links. Amazon S3 supports neither.
        """
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        self.write_text(temp_path, text)
        source, target = (
            self._hadoop.makeQualified(self._path(name)) for name in (temp_path, path)
        )
        try:
            if self._hadoop.getUri().getScheme() == "file":
                # Some mounted file systems do not support hard links; fall back to a rename on those.
                with suppress(OSError):
                    os.link(source.toUri().getPath(), target.toUri().getPath())
                    return True
            if not self.exists(path) and self._hadoop.rename(source, target):
                return True
            if not self.exists(path):
                raise OSError(f"cannot rename {temp_path} to {path}")
            return False
        finally:
            self._hadoop.delete(source, False)

    def claim(self, prefix: str) -> str:
        """Return ``prefix`` with a random suffix, and register that path as a directory owned by this run."""
        folder = f"{prefix}-{uuid.uuid4().hex[:12]}"
        _created_dirs.add(folder)
        return folder

    def discard(self, folder: str) -> bool:
        """Delete a directory owned by this run, or a partition directly under one. Other paths are ignored."""
        parent, _, name = folder.rpartition("/")
        if folder not in _created_dirs and not (
            parent in _created_dirs and "=" in name
        ):
            return False
        _created_dirs.discard(folder)
        return self._hadoop.delete(self._path(folder), True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a shared temporary directory for a job's intermediate files, and delete it on exit."""
    folder = new_run_dir(spark)
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    try:
        yield folder
    finally:
        fs._hadoop.delete(fs._path(folder), True)


def resolve_arrow_path(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and path, since Python workers have no Hadoop client."""
    scheme, authority, path = _QUALIFIED_PATH.fullmatch(qualified_path).groups("")
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def write_file_if_absent(qualified_path: str, content: bytes) -> bool:
    """Atomically write a file from within a task unless it already exists. Return whether it was written."""
    fs, path = resolve_arrow_path(qualified_path)
    if fs.get_file_info(path).is_file:
        return False
    temp_path = f"{path}.{uuid.uuid4().hex}.pending"
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(temp_path, compression=None) as sink:
        sink.write(content)
    fs.move(temp_path, path)
    return True
