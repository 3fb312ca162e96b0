"""Directory operations using the Hadoop FileSystem API, so they work on any file system Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a shared file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def has(self, name: str = ".") -> bool:
        return self._fs.exists(self._entry(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, such as ``*/part-*``."""
        paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._entry(pattern)) or ()
        )
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return ``False`` and change nothing if it already exists."""
        temp_name = self.new_name("_draft-")
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        created = not self.has(name) and self.move(temp_name, self, name)
        self._made.discard(name)
        self.remove_own(temp_name)
        return created

    def move(self, name: str, target: "Folder", new_name: str) -> bool:
        """Move a file within the file system if it exists. If this instance owns it, ``target`` takes ownership."""
        destination = target._entry(new_name)
        if not (self.has(name) and self._fs.mkdirs(destination.getParent())):
            return False
        moved = self._fs.rename(self._entry(name), destination)
        if moved and not self._made.isdisjoint((name, name.partition("/")[0])):
            self._made.discard(name)
            target._made.add(new_name)
        return moved

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for an entry the caller is about to write, and mark it as owned by this instance."""
        name = f"{prefix}{uuid4().hex[:16]}"
        self._made.add(name)
        return name

    def remove_own(self, name: str) -> None:
        """Delete an entry only if this instance owns it."""
        if name in self._made:
            self._fs.delete(self._entry(name), True)
            self._made.discard(name)

    def remove_all_own(self) -> None:
        for name in sorted(self._made):
            self.remove_own(name)

    def _entry(self, name: str):
        return self._hadoop_path(self / name)
