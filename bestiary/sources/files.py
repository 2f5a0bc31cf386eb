"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on storage shared across the cluster: HDFS, an object store or a mounted directory."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Return the contents of a small file, or '' if it doesn't exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file with `text`."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the files in this directory that end in `old_suffix` to end in `new_suffix`, one at a time."""
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            source_path = statuses.next().getPath()
            if source_path.getName().endswith(old_suffix):
                target_path = self._path.suffix(
                    f"/{source_path.getName().removesuffix(old_suffix)}{new_suffix}"
                )
                if not self._files.rename(source_path, target_path):
                    raise OSError(f"Could not rename {source_path.toString()}.")


class WorkFolder(SharedPath):
    """A uniquely named working directory created by this run. Only these paths support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._files.deleteOnExit(self._path)
