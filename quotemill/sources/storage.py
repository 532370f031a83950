"""Lightweight metadata operations on Spark's configured file system. This module never deletes data."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


class StoragePath:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. Raises if it already exists."""
        temp_path = f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(StoragePath(self._spark, temp_path)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish_from(temp_path)

    def publish_from(self, temp_path: str) -> None:
        """Rename a fully written temporary file or folder to this path. Raises if this path already exists."""
        if self.exists():
            raise FileExistsError(self.absolute())
        if not self._files.rename(
            StoragePath(self._spark, temp_path)._path, self._path
        ):
            raise OSError(f"could not rename {temp_path} to {self.absolute()}")


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a recursive file stream reader with `maxFileAge` raised so that old files are never skipped."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
