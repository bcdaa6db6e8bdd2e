"""I/O for small metadata files, such as manifests, on any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way everywhere."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def as_glob(path: str) -> str:
    """Return a glob matching only this path, which lets a file stream read even a single file."""
    folder, slash, name = re.sub(
        r"[][{}*?\\]", r"\\\g<0>", path.rstrip("/")
    ).rpartition("/")
    return f"{folder}{slash}{{{name}}}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value as single-line JSON, compatible with ``spark.read.json``."""
    write_text(spark, path, json.dumps(value, default=str) + "\n")


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically, raising ``FileExistsError`` if the path already exists."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, value)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
