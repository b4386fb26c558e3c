"""Folders on the cluster's file system."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class InputChangedError(ValueError):
    """Raised when a load is rerun with different input."""


class Folder:
    """A path on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder does not exist."""
        return sorted(path.getName() for path in self._glob(f"{prefix}*"))

    def holders_of(self, name: str) -> list[str]:
        """Return the sorted names of the subfolders that contain an entry called ``name``."""
        return sorted(path.getParent().getName() for path in self._glob(f"*/{name}"))

    def _glob(self, pattern: str) -> list[Any]:
        return [
            entry.getPath()
            for entry in self._file_system.globStatus((self / pattern)._hadoop_path)
            or ()
        ]

    def write_text(self, text: str) -> None:
        """Create a small file. Fails if it exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remember(self, name: str, text: str) -> str:
        """Store ``text`` under ``name`` unless a value already exists, and return the stored value."""
        self.publish(name, lambda staging: (staging / "text").write_text(text))
        return (self / name / "text").read_text()

    def claim(self, name: str, fingerprint: str) -> None:
        """Record a load's input fingerprint. Reruns are no-ops, so reusing the name with different input must fail."""
        if (self / "inputs").remember(name, fingerprint) != fingerprint:
            raise InputChangedError(
                f"{self.path} has had other input as {name}; choose a new load id, output or checkpoint"
            )

    def new(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder."""
        return OwnedFolder(self.spark, f"{self.path}/{prefix}-{uuid4().hex}")

    def publish(
        self, name: str, write_fn: Callable[[Folder], None]
    ) -> OwnedFolder | None:
        """Atomically create the subfolder ``name`` and return it, or return None if another writer did so first.

        ``write_fn`` populates a hidden staging folder, which is then renamed, so a failure leaves no partial output.
        """
        target = self / name
        if target.exists():
            return None
        staging = self.new("_draft")
        try:
            write_fn(staging)
            return staging.rename(target)
        finally:
            staging.remove()

    def adopt(self, name: str, staging: OwnedFolder) -> None:
        """Like ``publish``, but for a staging folder already written elsewhere on the same file system."""
        self._file_system.mkdirs(self._hadoop_path)
        staging.rename(self / name)


class OwnedFolder(Folder):
    """A folder created by this run. Only these folders are ever deleted."""

    def part(self, name: str) -> OwnedFolder:
        return OwnedFolder(self.spark, f"{self.path}/{name}")

    def rename(self, target: Folder) -> OwnedFolder | None:
        """Move this folder to ``target`` and return it, or return None if the target already exists."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            if target.exists():
                return None
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If the target is an existing folder, Hadoop reports success and moves the source inside it.
        nested_folder = OwnedFolder(self.spark, (target / self.name).path)
        if nested_folder.exists():
            nested_folder.remove()
            return None
        return OwnedFolder(self.spark, target.path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
