"""File metadata operations on any file system available through the session's Hadoop config."""

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_PARALLEL_MOVES = 16


class FileSystemClient:
    """Hadoop FileSystem wrapper to list, move and size files. Never reads or writes table data."""

    def __init__(self, spark: SparkSession):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def walk(self, path: str) -> Iterator[str]:
        """Yield all files at or under ``path``, including hidden ones; nothing if it is missing."""
        fs, hadoop_path = self._locate(path)
        if fs.isFile(hadoop_path):
            yield path
        elif fs.exists(hadoop_path):
            for status in fs.listStatus(hadoop_path):
                child_path = f"{path}/{status.getPath().getName()}"
                yield from (
                    self.walk(child_path) if status.isDirectory() else [child_path]
                )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Move within one file system, creating the parent folder and never overwriting."""
        fs, destination = self._locate(target)
        if fs.exists(destination):
            raise FileExistsError(target)
        fs.mkdirs(destination.getParent())
        if not fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, source_to_target: Mapping[str, str]) -> None:
        """Move each source path to its target in parallel."""
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(self.move, source_to_target, source_to_target.values()))

    def set_modified(self, path: str, epoch_millis: int) -> None:
        fs, hadoop_path = self._locate(path)
        fs.setTimes(hadoop_path, epoch_millis, -1)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Write a small new file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class CreatedPathTracker(FileSystemClient):
    """File system client that tracks the paths it creates and can delete only those."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._own: set[str] = set()

    def claim(self, path: str) -> str:
        """Register ownership of a new output path, failing if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._own.add(path)
        return path

    def move(self, source: str, target: str) -> None:
        super().move(source, target)
        if self.owns(source):
            self._own.remove(source)
            self._own.add(target)

    def owns(self, path: str) -> bool:
        return path in self._own

    def remove(self, path: str) -> None:
        if not self.owns(path):
            raise PermissionError(f"{path} was not made by this run")
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        self._own.remove(path)
