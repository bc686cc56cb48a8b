"""Basic file operations for any Hadoop-compatible file system available to Spark."""

from itertools import islice

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop client for the file system containing ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._client = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._client.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        self._client.delete(self._path(path), True)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._client.getContentSummary(self._path(path)).getLength()

    def names(self, path: str, depth: int = 1, limit: int | None = None) -> list[str]:
        """List relative paths at ``depth``, skipping those Spark treats as hidden. ``limit`` applies only at depth 1."""
        if depth > 1:
            children = self.names(path)
            return [
                f"{child}/{name}"
                for child in children
                for name in self.names(f"{path}/{child}", depth - 1)
            ]
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._client.listStatus(self._path(path))
        )
        return sorted(
            islice((name for name in names if not name.startswith(("_", "."))), limit)
        )

    def rename(self, source: str, destination: str) -> None:
        """Rename a file or directory. Fails if the destination already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        self._client.mkdirs(self._path(destination).getParent())
        if not self._client.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not rename {source} to {destination}")

    def first_line(self, path: str) -> str:
        """Return the first non-blank line of a plain or compressed text file, or an empty string if there is none."""
        codecs = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._client.getConf()
        )
        stream = self._client.open(self._path(path))
        codec = codecs.getCodec(self._path(path))
        if codec and self.size(path):
            stream = codec.createInputStream(stream)
        reader = self._jvm.java.io.BufferedReader(
            self._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        try:
            lines = (
                line.removeprefix("\N{BYTE ORDER MARK}")
                for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if max(line, default=" ") > " "), "")
        finally:
            reader.close()

    def read_text(self, path: str) -> str:
        stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._client.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
