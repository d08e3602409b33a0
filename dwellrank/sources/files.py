"""Directory listing and marker file utilities for any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A local, HDFS or object-store path, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self) -> tuple[Any, Any]:
        """Return the JVM ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the absolute URI. The catalog would resolve a relative path against the warehouse directory."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in this directory."""
        file_system, path = self.hadoop()
        return {
            status.getPath().getName(): status.getLen()
            for status in file_system.listStatus(path)
        }

    def read_json(self) -> Any:
        file_system, path = self.hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write JSON to a temporary file and rename it, so that readers never see a partial write."""
        file_system, path = self.hadoop()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")
