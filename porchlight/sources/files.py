"""File system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Skip the _SUCCESS marker for directories whose completion is recorded elsewhere.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Zstandard compresses log text much better than Spark's default codec. Row groups are correspondingly smaller,
# since a reader may decompress an entire row group at once.
LOG_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


class Folder:
    """A directory on any Hadoop file system available to the session. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def matching(self, pattern: str = "") -> list[str]:
        """Return the full paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        statuses = self._files.globStatus(self._at(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def visible(self, name: str = "", depth: int = 1) -> list[str]:
        """List relative paths ``depth`` levels below a subdirectory, skipping names starting with ``_`` or ``.``."""
        pattern = "/".join([name, *["[^_.]*"] * depth]).lstrip("/")
        return ["/".join(path.split("/")[-depth:]) for path in self.matching(pattern)]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @staticmethod
    def unused_name(prefix: str) -> str:
        return f"{prefix}{uuid4().hex}"

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name owned by this instance.

        Only owned subdirectories, and paths moved out of them, can be deleted with :meth:`discard`.
        """
        name = self.unused_name(prefix)
        self._made.add(name)
        return name

    def move(self, source: str, name: str) -> None:
        """Rename a file or subdirectory, failing if the destination exists."""
        self._files.mkdirs(self._at(name).getParent())
        if self.exists(name) or not self._files.rename(
            self._at(source), self._at(name)
        ):
            raise OSError(f"could not rename {self / source} to {self / name}")
        if source.partition("/")[0] in self._made:
            self._made.add(name)

    def discard(self, name: str) -> None:
        """Delete a path owned by this instance. Raise ``PermissionError`` for any other path."""
        if name not in self._made:
            raise PermissionError(f"{self / name} was not made by this run")
        self._made.remove(name)
        self._files.delete(self._at(name), True)

    def publish(self, staging_dir: str, name: str) -> bool:
        """Atomically rename a staging directory to its final name. Return False if that name is already taken."""
        if self.exists(name):
            return False
        if not self._files.rename(
            self._at(staging_dir), self._at(name)
        ) and not self.exists(name):
            raise OSError(f"could not rename {self / staging_dir} to {self / name}")
        # If a concurrent writer published first, the staging directory stays in place or, on some file systems,
        # is moved inside the destination.
        published = not (
            self.exists(staging_dir)
            or self.exists(f"{name}/{staging_dir.rpartition('/')[2]}")
        )
        if published and staging_dir in self._made:
            self._made ^= {staging_dir, name}
        return published
