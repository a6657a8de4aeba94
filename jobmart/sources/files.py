"""Hadoop file system operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def last_entry(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder matching a glob, or None."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def subfolders(self) -> list[str]:
        entries = self._fs.listStatus(self._path) if self.exists() else ()
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename this file, failing if ``target`` already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())


class OwnedFolder(Location):
    """A temporary folder created by this process, which may only delete folders it owns."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
        self.path = path

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
