"""File utilities for any Hadoop-compatible file system accessible from the Spark session."""

import posixpath

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a base path, which may be a URI."""
    return posixpath.join(str(base_path), *parts)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-hidden file at or under the path, or None. Avoids a full recursive listing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if entry.getPath().getName().startswith(("_", ".")):
            continue
        if entry.isFile():
            return entry.getPath().toString()
        if data_file := find_data_file(spark, entry.getPath().toString()):
            return data_file
    return None


def get_total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_first_line(spark: SparkSession, path: str) -> bytes:
    """Read a file's first line as bytes, excluding the line feed."""
    num_bytes = 4096
    while (
        b"\n" not in (head := read_leading_bytes(spark, path, num_bytes))
        and len(head) == num_bytes
    ):
        num_bytes *= 4
    return head.partition(b"\n")[0]


def read_leading_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` from the start of a file, for format detection."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()
