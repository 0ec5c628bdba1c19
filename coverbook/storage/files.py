"""File operations that Spark has no API for, on any Hadoop file system configured for the cluster."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory, ``<data_dir>/<name>.parquet``."""
    return join(data_dir, f"{name}.parquet")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def inputs(rows: DataFrame) -> list[str]:
    """Return the URIs of a DataFrame's input files, including empty ones, fetched in a single Py4J call."""
    string_utils = getattr(rows.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return list(
        filter(None, string_utils.join("\n", rows._jdf.inputFiles()).split("\n"))
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def depth(spark: SparkSession, folder: str) -> int:
    """Return the depth of ``folder`` below the root of its file system."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(hadoop_path).depth()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` on failure."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def change_suffix(
    spark: SparkSession, folder: str, suffix: str, new_suffix: str
) -> None:
    """Change the suffix of Spark's part files in ``folder`` to match their actual format."""
    for part_file in matching(spark, join(escape_glob(folder), f"part-*{suffix}")):
        rename(spark, part_file, part_file.removesuffix(suffix) + new_suffix)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by ``write_text_atomic``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
