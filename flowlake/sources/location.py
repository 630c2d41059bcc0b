"""Path operations and idempotent folder writes on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def generate_run_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved the same way as in Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self.absolute()._hadoop_path.getParent().toString())

    @property
    def name(self) -> str:
        """The final path component."""
        return self._hadoop_path.getName()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"([\\\[\]{}*?])", r"\\\1", self.path)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._file_system.isFile(self._hadoop_path)

    def absolute(self) -> Location:
        """Return the fully qualified location, including the file system scheme."""
        return Location(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def uri(self) -> str:
        """Return the full, encoded URI, as a scan reports it in ``_metadata.file_path``."""
        return self.absolute()._hadoop_path.toUri().toString()

    def arrow_uri(self) -> str:
        """Return the full URI with a PyArrow-compatible scheme."""
        return re.sub(r"\As3a:", "s3:", self.uri())

    def default_replication(self) -> int:
        """Return the default replication factor for new files at this path."""
        return self._file_system.getDefaultReplication(self._hadoop_path)

    def names(self) -> list[str]:
        """List this folder's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Like ``write_text``, but stage and rename the file so readers never see a partial write."""
        self._attempt(lambda path: Location(self.spark, path).write_text(text)).move_to(
            self
        )

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``. The target must not exist, but its parent folder must."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_once(self, write_fn: Callable[[str], None]) -> bool:
        """Create this folder with ``write_fn`` unless it exists; return whether it was written.

        ``write_fn`` receives a hidden sibling staging path, which is renamed on success. The folder
        is therefore either absent or complete, and retrying an interrupted job is idempotent.
        """
        if self.exists():
            return False
        self._attempt(write_fn).move_to(self)
        return True

    def overwrite(self, write_fn: Callable[[str], None]) -> None:
        """Like ``write_once``, but replace any existing content.

        The old content stays readable until the write completes. It is then backed up under the
        hidden sibling ``_replaced``, so a wrong path or a bad run causes no data loss.
        """
        staging = self._attempt(write_fn)
        if self.exists():
            backup_dir = self.parent / "_replaced"
            backup_dir.make_folder()
            self.move_to(backup_dir / f"{self.name}-{generate_run_name()}")
        staging.move_to(self)

    def _attempt(self, write_fn: Callable[[str], None]) -> Location:
        staging = self.parent / f"_attempt-{generate_run_name()}"
        write_fn(staging.path)
        return staging

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder:
    """A unique subfolder of ``parent`` that is deleted on request or on application exit."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.location = parent / f"{prefix}-{generate_run_name()}"
        self.location.make_folder()
        self._file_system, self._made = (
            self.location._file_system,
            self.location._hadoop_path,
        )
        self._file_system.deleteOnExit(self._made)

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Recursively delete the folder created by this instance."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)
