"""Filesystem metadata through Hadoop's FileSystem API.

Works for any URI Spark can read (local folders, HDFS, ``s3a://``); used only
for driver-side metadata such as existence checks and listings.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_GLOB = re.compile(r"([\[\]{}*?\\])")


def glob_escape(path: str) -> str:
    """Escape Hadoop glob characters so ``path`` names exactly one file."""
    return _GLOB.sub(r"\\\1", path)


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p, p.getFileSystem(conf)


def normalize_uri(uri: str) -> str:
    """One spelling of a local-file URI (``file:///a`` and ``file:/a`` become ``file:/a``)."""
    if uri.startswith("file:"):
        return "file:/" + uri[5:].lstrip("/")
    return uri


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority added)."""
    p, fsys = _path(spark, path)
    return str(fsys.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists."""
    p, fsys = _path(spark, path)
    return bool(fsys.exists(p))


def has_children(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a directory with at least one entry."""
    p, fsys = _path(spark, path)
    if not fsys.exists(p):
        return False
    return len(fsys.listStatus(p)) > 0


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents."""
    p, fsys = _path(spark, path)
    fsys.mkdirs(p)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text as the file ``path``, replacing an earlier one."""
    p, fsys = _path(spark, path)
    out = fsys.create(p, True)
    try:
        out.writeUTF(text)
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text that ``write_note`` left in ``path``, or None if there is no such file."""
    p, fsys = _path(spark, path)
    if not fsys.exists(p):
        return None
    file = fsys.open(p)
    try:
        return str(file.readUTF())
    finally:
        file.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of directory ``path``."""
    p, fsys = _path(spark, path)
    if not fsys.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fsys.listStatus(p)]


def file_name(path: str) -> str:
    """The last part of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Move a file; raises if that fails, as when ``target`` exists."""
    p, fsys = _path(spark, path)
    if not fsys.rename(p, _path(spark, target)[0]):
        raise OSError(f"cannot move {path} to {target}")
