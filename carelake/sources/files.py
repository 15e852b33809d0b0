"""Small metadata file I/O and directory listings on any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Thin wrapper for Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._locate(location)
        return fs.getContentSummary(path).getLength()

    def children(self, location: str) -> list[str]:
        fs, path = self._locate(location)
        return sorted(
            f"{location}/{status.getPath().getName()}" for status in fs.listStatus(path)
        )

    def qualify(self, location: str) -> str:
        """Return ``location`` as a fully qualified path, including its scheme."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def read_json(self, location: str) -> Any:
        return json.loads(self.read(location))

    def read(self, location: str) -> bytes:
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, location: str, value: Any) -> None:
        self.create(location, json.dumps(value).encode())

    def create(self, location: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        folder, name = location.rsplit("/", 1)
        temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
        fs, path = self._locate(temp_path)
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, location)

    def rename(self, source: str, target: str) -> None:
        fs, path = self._locate(target)
        fs.mkdirs(path.getParent())
        if fs.exists(path) or not fs.rename(self._path_class(source), path):
            raise FileExistsError(target)

    @contextmanager
    def short_lived_folder(self, parent: str) -> Iterator[str]:
        """Create a unique directory under ``parent`` and delete it when the block exits."""
        location = self.make_temporary_folder(parent)
        try:
            yield location
        finally:
            fs, path = self._locate(location)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    def make_temporary_folder(self, parent: str) -> str:
        """Create a unique directory under ``parent`` that is deleted when the application exits."""
        location = f"{parent.rstrip('/')}/carelake-{uuid.uuid4().hex}"
        fs, path = self._locate(location)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return location
