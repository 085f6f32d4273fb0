"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._at("")).toString()

    def name(self) -> str:
        """Return the last component of the fully qualified path."""
        return self.absolute().rpartition("/")[2]

    def parent(self) -> Folder:
        """Return the parent folder."""
        return Folder(
            self._spark, self._fs.makeQualified(self._at("")).getParent().toString()
        )

    def child(self, name: str) -> Folder:
        """Return a subfolder, which need not exist."""
        return Folder(self._spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or folder with the given name."""
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._fs.listStatus(self._at(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(
        self, name: str, new_name: str, target_folder: Folder | None = None
    ) -> None:
        """Move a file or folder within the same file system. The target must not exist."""
        target = self._fs.makeQualified((target_folder or self)._at(new_name))
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise FileExistsError(target.toString())

    def _at(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary subfolder. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._at(""))

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._fs.delete(self._at(""), True)

    def remove_on_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._at(""))
