"""Small file-system calls through Hadoop's FileSystem API.

Going through Hadoop keeps the same code working on local disk, HDFS and
object stores. Only listing, existence checks and tiny marker files are done
here; all data goes through Spark readers and writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the direct children of ``path``; empty if missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [(status.getPath().getName(), bool(status.isDirectory()))
            for status in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; raises if the path is taken."""
    part = f"{path}.{uuid.uuid4().hex}.part"
    write_text(spark, part, text)
    jvm = spark.sparkContext._jvm
    fs, source = _fs_and_path(spark, part)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(source, jvm.org.apache.hadoop.fs.Path(path), options)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, making the folders above its new place."""
    fs, hsource = _fs_and_path(spark, source)
    _, htarget = _fs_and_path(spark, target)
    fs.mkdirs(htarget.getParent())
    if not fs.rename(hsource, htarget):
        raise OSError(f"cannot move {source} to {target}")


def glob_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """(path without scheme, bytes) of the files that match a Hadoop glob, hidden ones included."""
    fs, hpath = _fs_and_path(spark, pattern)
    return [(status.getPath().toUri().getPath(), int(status.getLen()))
            for status in fs.globStatus(hpath) or [] if status.isFile()]


def count_lines(spark: SparkSession, path: str) -> int:
    """Number of lines of one text file, read as a stream."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs_and_path(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return int(reader.lines().count())
    finally:
        reader.close()
