"""Single-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class AtomicFolder:
    """A directory of write-once text files, each created atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString().rstrip("/")

    def make(self) -> AtomicFolder:
        """Create the directory. Raises ``FileExistsError`` if it exists and is not empty."""
        if self._files.exists(self._path) and len(self._files.listStatus(self._path)):
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        return self

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, *contents: str | AtomicFolder) -> None:
        """Concatenate strings and part files streamed from Spark output directories into a new file.

        Raises ``FileExistsError`` if the file already exists.
        """
        temp_path = self._to_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            for content in contents:
                if isinstance(content, str):
                    stream.write(content.encode())
                else:
                    content._copy_parts(stream)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._to_path(self._path, name)
        ):
            raise FileExistsError(f"{self._path.toString()}/{name}")

    def _copy_parts(self, output_stream: object) -> None:
        file_names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        part_files = (name for name in file_names if name.startswith("part-"))
        for name in sorted(
            part_files, key=lambda name: (int(name.split("-")[1]), len(name), name)
        ):
            input_stream = self._files.open(self._to_path(self._path, name))
            try:
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()
