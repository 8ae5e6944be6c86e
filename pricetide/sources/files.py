"""Directory listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True, order=True)
class FileEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool
    size: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystemClient:
    """Hadoop FileSystem API wrapper for metadata operations. It never handles table data."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._claimed: set[str] = set()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def list_folder(self, folder: str) -> list[FileEntry]:
        """List a directory's direct children sorted by name. A missing directory yields none."""
        fs, hadoop_path = self._locate(folder)
        return (
            sorted(map(_to_file_entry, fs.listStatus(hadoop_path)))
            if fs.exists(hadoop_path)
            else []
        )

    def glob(self, pattern: str) -> list[FileEntry]:
        fs, hadoop_path = self._locate(pattern)
        return sorted(map(_to_file_entry, fs.globStatus(hadoop_path) or ()))

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {folder}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path_class(source), target_path):
            raise OSError(f"cannot move {source} to {target}")

    def claim(self, folder: str) -> None:
        """Register ``folder`` as owned by this client. It must not exist yet."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._claimed.add(folder)

    def remove_if_claimed(self, folder: str) -> None:
        """Recursively delete ``folder`` if this client claimed it; otherwise do nothing."""
        if folder in self._claimed:
            self._claimed.remove(folder)
            fs, hadoop_path = self._locate(folder)
            fs.delete(hadoop_path, True)

    def make_passing_folder(self, folder: str) -> None:
        """Create a temporary directory that is deleted when the application exits."""
        self.claim(folder)
        self.make_folder(folder)
        fs, hadoop_path = self._locate(folder)
        fs.deleteOnExit(hadoop_path)

    def uri_of(self, path: str) -> str:
        return self._path_class(path).toUri().toString()

    def first_line(self, path: str) -> str:
        """Read a UTF-8 file up to, but not including, the first line feed."""
        fs, hadoop_path = self._locate(path)
        scanner = self._jvm.java.util.Scanner(fs.open(hadoop_path), "UTF-8")
        try:
            return scanner.findWithinHorizon("[^\n]*", 0) or ""
        finally:
            scanner.close()

    def read_marker(self, path: str) -> dict[str, Any]:
        return json.loads(self.first_line(path))

    def write_marker(self, path: str, content: dict[str, Any]) -> None:
        """Write a single-line JSON marker file."""
        self.write_bytes(path, json.dumps(content).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def _to_file_entry(status: Any) -> FileEntry:
    path = status.getPath().toString()
    return FileEntry(
        path.rpartition("/")[2], path, status.isDirectory(), status.getLen()
    )
