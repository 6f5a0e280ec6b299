"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

# Above this many files, fingerprint with a Spark job instead of walking them on the driver.
_MAX_WALKED_FILES = 500


def join(folder: str, *names: str) -> str:
    """Append path segments to a folder, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    # Look up the fully qualified name: chained access would search the classpath at every dot.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of each file under ``path``, if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    pending = [hadoop_path] if fs.exists(hadoop_path) else []
    entries = []
    while pending:
        statuses = fs.listStatus(pending.pop())
        if len(entries) + len(pending) + len(statuses) > _MAX_WALKED_FILES:
            return _fingerprint_distributed(spark, path)
        for status in statuses:
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                mtime = status.getModificationTime()
                entries.append(f"{status.getPath()} {status.getLen()} {mtime}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()


def _fingerprint_distributed(spark: SparkSession, path: str) -> str:
    """Hash file metadata in a Spark job. No file is opened, as ``content`` is not selected."""
    files_df = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime").cast("decimal(20, 0)")
    file_count, hash_sum = files_df.agg(count("*"), F.sum(file_hash)).first()
    return hashlib.sha256(f"{file_count} {hash_sum}".encode()).hexdigest()


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within one file system. ``target`` must not already exist."""
    (fs, source), (_, destination) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Cannot move {path} to {target}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named folder created in ``parent``. The library only deletes managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "wardmetrics"):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        create_folder(spark, self.path)

    def move_into(self, parent: str) -> None:
        move(self._spark, self.path, join(parent, self.name))
        self.path = join(parent, self.name)

    def remove(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def create_temporary_folder(spark: SparkSession, parent: str) -> ManagedFolder:
    """Create a folder in ``parent`` that is deleted on application exit, unless removed earlier."""
    folder = ManagedFolder(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder.path)
    fs.deleteOnExit(hadoop_path)
    return folder
