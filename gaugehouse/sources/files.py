"""Helpers for small control files and directory listings on any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def create(self) -> "Folder":
        self._fs.mkdirs(self._root)
        return self

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def has_file(self, name: str) -> bool:
        return self._fs.isFile(self._child(name))

    def has_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._child(name))

    def find(self, pattern: str, max_bytes: int | None = None) -> list[str]:
        """Return the sorted relative paths that match a glob pattern, skipping files over ``max_bytes``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        paths = (
            match.getPath().toString()
            for match in matches
            if max_bytes is None or match.getLen() <= max_bytes
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or ``None`` if it does not exist."""
        if not self.has_file(name):
            return None
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file via a temporary file and rename, so readers never see a partial write."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.has_file(name) or not self._fs.rename(temp_path, self._child(name)):
            self._rename_over(temp_path, self._child(name))

    def session_folder(self, prefix: str) -> "SessionFolder":
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        return SessionFolder(self, prefix)

    @contextmanager
    def working_folder(
        self, prefix: str, keep_with: str | None = None
    ) -> Iterator["Folder"]:
        """Yield a temporary subdirectory that is deleted when the context exits.

        The directory is retained if the block raises after writing the marker file ``keep_with`` to it.
        """
        folder = self._new_subfolder(prefix)
        failed = True
        try:
            yield folder
            failed = False
        finally:
            if not (failed and keep_with and folder.has_file(keep_with)):
                self._fs.delete(folder._root, True)

    def _rename_over(self, source: JavaObject, target: JavaObject) -> None:
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context_cls.getFileContext(self._fs.getUri(), self._fs.getConf()).rename(
            source, target, options
        )

    def _new_subfolder(self, prefix: str) -> "Folder":
        return Folder(self.spark, self / f"{prefix}-{uuid4().hex}").create()

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self / name)


class SessionFolder(Folder):
    """A temporary directory owned by this application, which can therefore safely delete it."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, parent / f"{prefix}-{uuid4().hex}")
        self.create()._fs.deleteOnExit(self._root)

    def remove_early(self) -> None:
        self._fs.delete(self._root, True)
