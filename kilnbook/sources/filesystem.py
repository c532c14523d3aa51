"""Path, directory and small-file utilities for Hadoop-compatible file systems."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI (local mount, HDFS, S3 or GCS) to an Arrow file system and path, for use in tasks."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Folder:
    """A directory on a Hadoop-compatible file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._hadoop.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._path_class(self._root, name)

    def full_name(self) -> str:
        """Return the fully qualified path, including the scheme, in the form Spark uses to report file paths."""
        return self._files.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return :meth:`full_name` as a percent-encoded URI, for use with :func:`resolve_file_system`."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._path(name))

    def has_folder(self, name: str) -> bool:
        """Return whether a subdirectory exists."""
        return (
            self.has(name) and self._files.getFileStatus(self._path(name)).isDirectory()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, sorted by path."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`matching`, or None, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def modified_at(self) -> int:
        """Return the modification time of the root path, which may also be a file, in epoch milliseconds."""
        return self._files.getFileStatus(self._root).getModificationTime()

    def write_text(self, name: str, text: str) -> None:
        """Create a UTF-8 file. Fails if the path already exists."""
        stream = self._files.create(self._path(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_folder(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises FileExistsError if the target exists or is created concurrently."""
        source = self._path(name)
        target = self._path(new_name)
        # If the target directory was created concurrently, Hadoop moves the source into it instead of failing.
        if (
            self.has(new_name)
            or not self._files.rename(source, target)
            or self.has(f"{new_name}/{source.getName()}")
        ):
            raise FileExistsError(
                f"Another writer has already taken {target.toString()}"
            )

    def replace_file(self, name: str, temp_name: str) -> None:
        """Atomically rename the file ``temp_name`` to ``name``, overwriting any existing file."""
        source = self._path(temp_name)
        target = self._path(name)
        # Bypass Hadoop's local checksum files, which would go stale when another program rewrites the file.
        is_local = self._files.getUri().getScheme() == "file"
        if not (self._files.getRawFileSystem() if is_local else self._files).rename(
            source, target
        ):
            rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(source, target, rename_options)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging directory. Anything left in it is deleted on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._path(name), True)
