"""Folder listings and small marker files on Spark's configured file system."""

from urllib.parse import unquote

from pyspark.sql import SparkSession

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self.path = str(path).rstrip("/")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path. The catalog would resolve a relative one against its warehouse directory."""
        return self._files.makeQualified(self._at("")).toString()

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def children(self, name: str = "") -> list[str]:
        """List the entry names in the folder, or in its subfolder ``name``, excluding hidden and marker files."""
        if not self.has(name):
            return []
        child_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(
            child for child in child_names if not child.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str, overwrite: bool = True) -> None:
        stream = self._files.create(self._at(name), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically via a rename, so readers never see a partial write."""
        self.write_text(f"{name}.draft", text, overwrite=False)
        if not self._files.rename(self._at(f"{name}.draft"), self._at(name)):
            raise OSError(f"Could not publish {self.path}/{name}")

    def take_in(self, uri: str) -> None:
        """Move a file on the same file system, if it still exists, under this folder, preserving its full path."""
        source = self._path_class(unquote(uri))
        target = self._at(source.toUri().getPath().lstrip("/"))
        if self._files.exists(source):
            self._files.mkdirs(target.getParent())
            if self._files.exists(target) or not self._files.rename(source, target):
                raise OSError(f"Could not move {uri} into {self.path}")


def is_partition_folder(name: str, column: str, values: set) -> bool:
    """Return whether ``name`` is Spark's partition folder name for any of the given ``values`` of ``column``."""
    return unquote(name) in {
        f"{column}={_NULL_PARTITION if value in (None, '') else value}"
        for value in values
    }
