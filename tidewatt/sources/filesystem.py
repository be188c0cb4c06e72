"""Basic file operations for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark ignores a file or directory with this name when reading a table."""
    return name.startswith(("_", "."))


class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def any_data_file(self) -> str | None:
        """Search recursively for a non-hidden file and return the first name found, or None."""
        if not self.exists():
            return None
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            if is_hidden(name := entry.getPath().getName()):
                continue
            if file_name := name if entry.isFile() else (self / name).any_data_file():
                return file_name
        return None

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Atomically create or replace this file, so readers see either the old or the new contents."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        # Use the raw file system locally, since a checksum file cannot be replaced in the same atomic rename.
        is_local = self._files.getUri().getScheme() == "file"
        fs = self._files.getRawFileSystem() if is_local else self._files
        temp_path = hadoop.Path(
            self._path.getParent(), f".{self._path.getName()}.draft"
        )
        stream = fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not is_local:
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileUtil.rename(fs, temp_path, self._path, options)
        elif not fs.rename(temp_path, self._path):
            raise OSError(f"Could not replace {self.path}")

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Fails if ``target`` exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this path. Jobs only call this on paths they created in the same run."""
        self._files.delete(self._path, True)
