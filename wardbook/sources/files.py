"""File utilities for any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.text = str(path)
        self._spark = spark
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.text)
        self.system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.system.exists(self.path)

    def require(self) -> None:
        """Raise `FileNotFoundError` if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"input not found: {self.text}")

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.system.makeQualified(self.path).toString()

    def version(self) -> tuple[int, int]:
        """Return the modification time in milliseconds and the size in bytes."""
        status = self.system.getFileStatus(self.path)
        return status.getModificationTime(), status.getLen()

    def names(self) -> list[str]:
        """List the directory's entries in sorted order, skipping hidden ones as Spark does."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self.system.listStatus(self.path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        self.system.mkdirs(self.path)

    def move_to(self, target: str) -> None:
        """Rename this file or directory. The target must not exist."""
        destination = Location(self._spark, target)
        if destination.exists():
            raise FileExistsError(target)
        if not self.system.rename(self.path, destination.path):
            raise OSError(f"could not rename {self.text} to {target}")

    def read_text(self) -> str:
        with closing(self.system.open(self.path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_head(self, num_bytes: int) -> bytes:
        """Read the first `num_bytes` bytes, decompressing if the file extension matches a codec."""
        codec_factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.system.getConf()).getCodec(self.path)
        raw_stream = self.system.open(self.path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self._spark, f"{self.path.getParent().toString()}/_{uuid.uuid4().hex}"
        )
        with closing(self.system.create(temp_file.path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self.text)
