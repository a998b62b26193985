"""File and folder operations for any Hadoop-compatible file system.

This module handles only paths and small text files; Spark reads and writes the data. Publishing
relies on renames, so it is atomic only where renames are, and assumes one writer per target.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            # The checksum wrapper around the local file system does not support concat.
            self._fs = self._fs.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, folder: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matches(self, pattern: str) -> bool:
        """Return whether a path or glob matches any file or folder."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; fail if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target) or ".")
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file; fail if it exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def can_concatenate(self, path: str) -> bool:
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate non-empty files into a new file in the same folder. HDFS copies no data."""
        sources = self._gateway.new_array(self._path, len(parts))
        for position, part in enumerate(parts):
            sources[position] = self._path(part)
        self.write_text(target, "")
        self._fs.concat(self._path(target), sources)

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def session_folder(self, parent: str) -> str:
        """Create a temporary folder in `parent` that is deleted when the application exits."""
        folder = posixpath.join(parent, f"scratch-{uuid.uuid4().hex}")
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Yield a hidden temporary path in `parent` and delete it recursively on exit."""
        path = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    @contextmanager
    def publishing(self, target: str) -> Iterator[str]:
        """Yield a staging path and rename it to `target` only if the block succeeds.

        An existing target is therefore always complete. It is never overwritten.
        """
        target = target.rstrip("/")
        if self.exists(target):
            raise FileExistsError(target)
        with self.scratch(posixpath.dirname(target)) as staging:
            yield staging
            self.move(staging, target)
