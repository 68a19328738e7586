"""Folder operations and atomic folder writes on any file system that Spark supports."""

from __future__ import annotations

import json
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

# Spark's readers ignore names that start with an underscore.
_STAGING_DIR = "_drafts"
_HISTORY_DIR = "_history"


class Folder:
    """A path accessible from every node in the cluster. It may not exist yet.

    ``neighbour`` is a folder on the same file system whose Hadoop ``FileSystem`` handle is reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        neighbour: Folder | None = None,
    ):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._neighbour = neighbour

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        if self._neighbour is not None:
            return self._neighbour._files
        return self._location.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def move_to(self, destination: Folder) -> None:
        """Rename this folder to ``destination``, which must not exist."""
        self._files.mkdirs(destination._location.getParent())
        if destination.exists() or not self._files.rename(
            self._location, destination._location
        ):
            raise OSError(f"could not move {self.path} to {destination.path}")

    def history(self) -> Folder:
        """Return the archive folder for a table's replaced data, located outside the path that readers scan."""
        parent, name = posixpath.split(self.path)
        return Folder(self.spark, posixpath.join(parent, _HISTORY_DIR, name), self)

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``, in sorted order."""
        entries = self._files.globStatus((self / f"{prefix}*")._location) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def read_note(self, name: str) -> Any:
        """Read and parse a small JSON file in this folder."""
        return json.loads(self.read_text(name))

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._location)) as stream:
            return stream.readAllBytes().decode()

    def write_note(self, name: str, content: Any) -> None:
        """Create a small JSON file in this folder."""
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())

    @contextmanager
    def draft(self) -> Iterator[StagingFolder]:
        """Yield a hidden staging folder that is renamed to this folder if published and deleted otherwise."""
        staging = StagingFolder(self)
        try:
            yield staging
        finally:
            if not staging.published:
                staging.discard()


class OwnedFolder(Folder):
    """A uniquely named folder. Only these folders are ever deleted, and only by the run that owns them."""

    def __init__(self, parent: Folder, prefix: str, token: uuid.UUID | None = None):
        self.name = f"{prefix}-{(token or uuid.uuid4()).hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}", parent)

    def discard(self) -> None:
        self._files.delete(self._location, True)


class StagingFolder(OwnedFolder):
    """A staging area for a destination folder that does not exist yet."""

    def __init__(self, destination: Folder):
        staging_root = posixpath.join(posixpath.dirname(destination.path), _STAGING_DIR)
        super().__init__(Folder(destination.spark, staging_root, destination), "draft")
        self._destination = destination
        self.published = False

    def publish(self) -> None:
        """Rename this folder to its destination. Raise ``FileExistsError`` if another writer published first."""
        destination = self._destination
        if not destination.exists():
            if not self._files.rename(self._location, destination._location):
                raise OSError(f"could not publish {destination.path}")
            # If the destination was created concurrently, the rename nests the staging folder inside it.
            nested = destination / self.name
            if not nested.exists():
                self.published = True
                return
            self._files.rename(nested._location, self._location)
        raise FileExistsError(f"another writer has published {destination.path}")
