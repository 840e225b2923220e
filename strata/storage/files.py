"""Small helpers over the Hadoop FileSystem of the session.

They work on whatever file system the table paths name (local, HDFS, object
stores), and only touch paths inside tables this library writes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> dict[str, int]:
    """Names of the sub-folders of ``path`` with their modification times in ms (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return {}
    return {s.getPath().getName(): s.getModificationTime() for s in fs.listStatus(p) if s.isDirectory()}


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Names of the files in ``path`` with their modification times in ms (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return {}
    return {s.getPath().getName(): s.getModificationTime() for s in fs.listStatus(p) if s.isFile()}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a file that nobody else has written; False if it is there already."""
    fs, p = _fs_and_path(spark, path)
    try:
        out = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def last_number(begun: Callable[[int], bool]) -> int:
    """The greatest number that has begun, of numbers without gaps from 1; 0 if none has. Takes a logarithmic number of steps."""
    low, step = 0, 1
    while begun(low + step):
        low, step = low + step, 2 * step
    while step > 1:
        step //= 2
        if begun(low + step):
            low += step
    return low


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value) -> None:
    write_text(spark, path, json.dumps(value, ensure_ascii=False, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def fingerprint(spark: SparkSession, path: str) -> str:
    """A value that changes when a file at or below ``path`` is added, removed or written again."""
    fs, p = _fs_and_path(spark, path)
    found, listing = [], fs.listFiles(p, True)
    while listing.hasNext():
        status = listing.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode("utf-8")).hexdigest()
