"""File system helpers built on the Hadoop API, so they work with any storage that Spark can access."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

# Temporary directories where Spark and Hadoop keep uncommitted output.
_UNFINISHED = r"(^|/)(_temporary|\.spark-staging-[^/]*)/"


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and authority of the file system that Spark resolves it to."""
    file_system, location = _resolve(spark, str(path))
    return file_system.makeQualified(location).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, location = _resolve(spark, path)
    return file_system.exists(location)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a :func:`qualify_path` result to a PyArrow file system and path, as Python workers cannot use Hadoop."""
    # Normalize the Hadoop-specific s3a and s3n schemes to s3.
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, location = _resolve(spark, path)
    return file_system.getContentSummary(location).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if it already exists."""
    file_system, location = _resolve(spark, path)
    file_system.create(location, False).close()


def _cast_java_array(
    spark: SparkSession, element_class: str, array: JavaObject
) -> JavaObject:
    """Copy a Java array to another element type. Py4J requires an array to match the parameter type exactly."""
    typed_array = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, element_class), len(array)
    )
    getattr(spark._jvm, "java.lang.System").arraycopy(
        array, 0, typed_array, 0, len(array)
    )
    return typed_array


def _get_status_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Return the sorted paths of a ``FileStatus`` array, fetched in bulk to avoid a Py4J call per file."""
    if statuses is None:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    paths = _cast_java_array(spark, "java.lang.Object", paths)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils").joinWith(
        "\0", paths
    )
    return sorted(filter(None, joined_paths.split("\0")))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    file_system, location = _resolve(spark, join_path(literal(folder), pattern))
    return _get_status_paths(spark, file_system.globStatus(location))


def _walk(
    spark: SparkSession, file_system: JavaObject, location: JavaObject
) -> list[str]:
    if file_system.getUri().getScheme() == "file":
        # Hadoop's local file system spawns a process per listed file. Use os.walk and hide checksums as Hadoop does.
        entries = os.walk(
            file_system.pathToFile(location).getPath(), onerror=_raise, followlinks=True
        )
        paths = (
            f"file:{folder}/{name}"
            for folder, _, file_names in entries
            for name in file_names
        )
        return sorted(path for path in paths if not re.search(r"/\.[^/]*\.crc\Z", path))
    iterators = getattr(spark._jvm, "org.apache.hadoop.util.functional.RemoteIterators")
    statuses = iterators.toList(file_system.listFiles(location, True)).toArray()
    return _get_status_paths(
        spark, _cast_java_array(spark, "org.apache.hadoop.fs.FileStatus", statuses)
    )


def _raise(error: OSError) -> None:
    raise error


def list_relative_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list relative file paths under a directory, excluding uncommitted output.

    Unlike Spark's own listing, this includes empty files and names that start with ``_`` or ``.``.
    """
    if not exists(spark, root := qualify_path(spark, folder)):
        return []
    relative_paths = (
        path.removeprefix(f"{root}/") for path in _walk(spark, *_resolve(spark, root))
    )
    return [path for path in relative_paths if not re.search(_UNFINISHED, path)]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of :func:`list_relative_paths` as a DataFrame with a ``file_path`` column."""
    return spark.createDataFrame(
        pa.table(
            {"file_path": pa.array(list_relative_paths(spark, folder), pa.string())}
        )
    )


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the base names of entries under a directory that match a glob pattern, sorted by path."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, folder, pattern)]


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it recursively on exit."""
    temp_dir = join_path(parent, f"run-{uuid.uuid4().hex}")
    file_system, location = _resolve(spark, temp_dir)
    file_system.mkdirs(location)
    try:
        yield temp_dir
    finally:
        file_system.delete(location, True)
