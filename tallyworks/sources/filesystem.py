"""Directory operations for persistent tables, on any file system that Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded URI, in the form that Spark uses to report file paths."""
        return self._root.toUri().toString()

    def exists(self, relative_path: str = ".") -> bool:
        """Return whether this directory, or a path under it, exists."""
        return self._system.exists(self._below(relative_path))

    def is_file(self) -> bool:
        """Return whether the path is a file. The path must exist."""
        return self._system.getFileStatus(self._root).isFile()

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._root).getLength()

    def version(self) -> str:
        """Return a version string (modification time and size) that changes when the file is rewritten."""
        status = self._system.getFileStatus(self._root)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._system.globStatus(self._below(pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def make_folder(self, relative_path: str = ".") -> None:
        """Create a directory and its parents if they are missing."""
        self._system.mkdirs(self._below(relative_path))

    def mark(self, relative_path: str) -> None:
        """Create an empty marker file. Creation is atomic, so it can signal a completed write."""
        self._system.create(self._below(relative_path)).close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small text file."""
        stream = self._system.create(self._below(relative_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self, relative_path: str) -> None:
        """Recursively delete a subdirectory. The caller must have written it during the current run."""
        self._system.delete(self._below(relative_path), True)

    def _below(self, relative_path: str):
        return self._to_path(f"{self.path}/{relative_path}")
