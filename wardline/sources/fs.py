"""File-system operations through Hadoop's FileSystem API.

Using the JVM's FileSystem keeps paths portable across local disks, HDFS and
object stores: the same call works wherever the cluster keeps its shared folder.
Only metadata operations run here (exists, list, rename, delete of our own
staging folders); data always moves through Spark.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark's file sources report it."""
    p = _path(spark, path)
    return str(_fs(spark, path).makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_file(spark: SparkSession, path: str) -> bool:
    p = _path(spark, path)
    f = _fs(spark, path)
    return bool(f.exists(p) and f.getFileStatus(p).isFile())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    if not exists(spark, folder):
        return []
    return [s.getPath().getName() for s in _fs(spark, folder).listStatus(_path(spark, folder))]


def stamp(spark: SparkSession, *paths: str) -> str:
    """A short digest of the files below the paths: their names, sizes and times.

    It changes whenever an input is written anew, and tells results of one state of
    the data from those of another.
    """
    found = []
    for path in paths:
        files = _fs(spark, path).listFiles(_path(spark, path), True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:16]


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder; raises when the file system refuses."""
    if not _fs(spark, source).rename(_path(spark, source), _path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Move a file onto ``target``, replacing what is there in one rename
    (``FileContext`` with the overwrite option; atomic on HDFS)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(_path(spark, target).toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(_path(spark, source), _path(spark, target), options)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 marker file (table metadata, a few bytes)."""
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None when there is none."""
    if not exists(spark, path):
        return None
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging file or folder that the calling job created in this run."""
    _fs(spark, path).delete(_path(spark, path), True)
