"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, returning None if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file. An existing file is replaced by a rename to avoid partial writes."""
    file_system, path = resolve_hadoop_path(spark, location)
    is_new = not file_system.exists(path)
    write_path = path if is_new else path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(write_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not is_new and not file_system.rename(write_path, path):
        # Distributed file systems need an explicit OVERWRITE option to rename onto an existing file.
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(write_path, path, rename_options)


def glob_names(spark: SparkSession, pattern: str, most: int | None = None) -> list[str]:
    """List the names of files and directories matching a glob, in order, limited to `most` if given."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    entries = file_system.globStatus(path) or []
    return [entries[index].getPath().getName() for index in range(len(entries))[:most]]


def get_folder_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of the files in a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()
