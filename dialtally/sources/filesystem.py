"""File operations missing from the DataFrame API, for any file system that Spark is configured to use."""

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop_class("fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            # Use the raw file system to avoid writing a hidden checksum file next to every output file.
            self._fs = self._fs.getRawFileSystem()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching `pattern`, fetched from the JVM as one string regardless of their number."""
        paths = self._hadoop_class("fs.FileUtil").stat2Paths(
            self._fs.globStatus(self._path(pattern))
        )
        return (
            self._gateway.jvm.scala.Predef.genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
            if paths
            else []
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def file_sizes(self, directory: str) -> dict[str, int]:
        """Return the size in bytes of each entry in `directory`, including hidden ones, keyed by name."""
        entries = self._fs.listStatus(self._path(directory))
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def first_line(self, path: str) -> str:
        """Read only the first line of a UTF-8 file."""
        line = self._hadoop_class("io.Text")()
        with closing(
            self._hadoop_class("util.LineReader")(self._fs.open(self._path(path)))
        ) as reader:
            reader.readLine(line)
        return line.toString()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file."""
        with closing(self._fs.create(self._path(path))) as stream:
            stream.write(text.encode())

    def can_concatenate(self, path: str) -> bool:
        """Return whether files can be concatenated without copying, as HDFS does by relinking their blocks."""
        # Hadoop's local file system also supports concat, but copies the bytes in the calling process.
        is_local = self._fs.getUri().getScheme() == "file"
        return not is_local and self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate non-empty files from the same directory into `target`. The source files are removed."""
        self._fs.create(self._path(target)).close()
        self._fs.concat(
            self._path(target),
            self._array(self._path, [self._path(part) for part in parts]),
        )

    def publish(self, source: str, target: str) -> None:
        """Rename a fully written file to `target`, overwriting any existing file."""
        rename_enum = self._hadoop_class("fs.Options$Rename")
        options = self._array(rename_enum, [rename_enum.OVERWRITE])
        self._hadoop_class("fs.FileUtil").rename(
            self._fs, self._path(source), self._path(target), options
        )

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Only use this on directories the caller created during this run."""
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._path(path).getFileSystem(self._conf).deleteOnExit(self._path(path))

    def _hadoop_class(self, name: str) -> JavaObject:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{name}")

    def _array(
        self, element_class: JavaObject, elements: Sequence[JavaObject]
    ) -> JavaObject:
        array = self._gateway.new_array(element_class, len(elements))
        for index, element in enumerate(elements):
            array[index] = element
        return array
