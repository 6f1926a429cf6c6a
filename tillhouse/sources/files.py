"""Hadoop file system utilities for local, HDFS and object store paths."""

from __future__ import annotations

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to `folder`."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the remaining entries of `source` into `target` on the same file system, without overwriting."""
    for name in list_entry_names(spark, source):
        file_system, hadoop_path = resolve_hadoop_path(spark, join_path(source, name))
        if not file_system.rename(
            hadoop_path, resolve_hadoop_path(spark, join_path(target, name))[1]
        ):
            raise OSError(f"couldn't move {name} from {source} to {target}")


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of an optionally compressed UTF-8 file, or None if the file is empty."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory_cls = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_cls(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    java_io = spark._jvm.java.io
    stream = file_system.open(hadoop_path)
    try:
        decompressed_stream = codec.createInputStream(stream) if codec else stream
        return java_io.BufferedReader(
            java_io.InputStreamReader(decompressed_stream, "UTF-8")
        ).readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Write a single-line JSON marker file to record that a step has run."""
    write_text(spark, path, json.dumps(content))


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Return the content written by `write_marker`, or None if the file is missing or partially written."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(first_line(spark, path) or "")
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
