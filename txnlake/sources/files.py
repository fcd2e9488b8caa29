"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory ``path`` contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as one string to avoid three Py4J calls per entry.
    listing = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.collection.mutable.ArraySeq.make(listing).mkString(
        "\0"
    )
    return sorted(
        child.rpartition("/")[2] for child in joined_paths.split("\0") if child
    )


def list_child_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of the ``<prefix><number>`` entries in ``path``."""
    names = [name for name in children(spark, path) if name.startswith(prefix)]
    return sorted(int(name.removeprefix(prefix)) for name in names)


def write_note(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a small JSON metadata file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_note(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by :func:`write_note`. Return None if it is missing or truncated."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/transient-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under ``parent`` that is deleted when the context exits."""
    path = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def move_children(
    spark: SparkSession, source: str, target: str, prefix: str = ""
) -> list[str]:
    """Move the contents of the directory ``source`` into ``target`` on the same file system.

    Prepends ``prefix`` to each name and returns the new paths.
    """
    if names := children(spark, source):
        make_folder(spark, target)
        _rename(spark, source, target, {name: prefix + name for name in names})
    return [f"{target}/{prefix}{name}" for name in names]


def change_suffix(
    spark: SparkSession, path: str, old_suffix: str, new_suffix: str
) -> None:
    """Replace the suffix of matching files in ``path``, since Spark's writers choose their own."""
    names = [name for name in children(spark, path) if name.endswith(old_suffix)]
    _rename(
        spark,
        path,
        path,
        {name: name.removesuffix(old_suffix) + new_suffix for name in names},
    )


def _rename(
    spark: SparkSession, source: str, target: str, renames: dict[str, str]
) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    for old_name, new_name in renames.items():
        if not fs.rename(
            source_path.suffix(f"/{old_name}"), target_path.suffix(f"/{new_name}")
        ):
            raise OSError(f"Could not move {source}/{old_name} to {target}/{new_name}.")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
