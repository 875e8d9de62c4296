"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Storage:
    """Hadoop FileSystem wrapper for string paths with any scheme the session's Hadoop configuration supports."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._api = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._api.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match, or an empty list if the folder does not exist."""
        statuses = self._file_system(pattern).globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def last_match(self, pattern: str) -> str | None:
        """Return the last ``glob`` match without fetching the others from the JVM."""
        statuses = self._file_system(pattern).globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def exists(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._file_system(pattern).globStatus(self._path(pattern)))

    def is_file(self, path: str) -> bool:
        """Return whether a file exists at this exact path."""
        return self._file_system(path).isFile(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        with closing(self._file_system(path).open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        """Write a small text file atomically."""
        staging_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        with closing(
            self._file_system(staging_path).create(self._path(staging_path), False)
        ) as stream:
            stream.write(text.encode())
        (self.publish if overwrite else self.move)(staging_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if ``target`` exists."""
        fs = self._file_system(target)
        target_path = self._path(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def publish(self, source: str, target: str) -> None:
        """Atomically rename the file ``source`` to ``target``, overwriting any existing file."""
        target_path = self._file_system(target).makeQualified(self._path(target))
        rename_enum = getattr(self._api, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._api.FileContext.getFileContext(
            target_path.toUri(), self._settings
        )
        context.rename(self._path(source), target_path, options)

    @contextmanager
    def draft_folder(self, parent: str) -> Iterator[str]:
        """Yield a new staging folder under ``parent`` that Spark readers ignore, and delete it on exit."""
        staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
        self._file_system(staging_dir).mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            self.delete_own(staging_dir)

    def delete_own(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders the caller named and created in this run."""
        self._file_system(folder).delete(self._path(folder), True)

    def _file_system(self, path: str) -> JavaObject:
        return self._path(path).getFileSystem(self._settings)


def path_basename(path: str) -> str:
    """Return the last segment of a path."""
    return path.rpartition("/")[2]
