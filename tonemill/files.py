"""File I/O on any Spark-supported file system: through the session for small files, inside tasks for large ones."""

from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Py4J encodes bytes as text, which takes several times their size, so transfer them in chunks.
_CHUNK_BYTES = 1024 * 1024
# Maps Hadoop URI schemes to their PyArrow equivalents, where they differ.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def task_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path, for use in tasks, which have no session."""
    scheme, _, path = qualified_path.partition(":")
    return FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )


class Folder:
    """A folder addressed by a path or URI. It need not exist until something is written to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    @classmethod
    def at_uri(cls, spark: SparkSession, uri: str) -> "Folder":
        """Create an instance from a percent-encoded URI, the format in which Spark reports input files."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path.

        Without a scheme, Spark resolves a path against its default file system, while a task uses its local disk.
        """
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        folder = self._hadoop_path(self.path)
        if not self._file_system.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(folder)
        )

    def size(self) -> int:
        """Return the total size in bytes of everything under this path."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.path)
        ).getLength()

    def read(self, name: str) -> bytes:
        """Return the contents of a file."""
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))
        except Py4JJavaError as exc:
            raise OSError(f"Could not read {self / name}") from exc
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._hadoop_path(self / f"{name}.partial")
        stream = self._file_system.create(temp_path, False)
        try:
            for offset in range(0, len(content), _CHUNK_BYTES):
                stream.write(content[offset : offset + _CHUNK_BYTES])
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._hadoop_path(self / name)):
            raise OSError(f"Could not publish {self / name}")

    def remove(self, name: str) -> None:
        """Recursively delete a child. Callers must only pass names that they generated and wrote themselves."""
        self._file_system.delete(self._hadoop_path(self / name), True)
