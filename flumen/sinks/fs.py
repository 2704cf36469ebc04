"""Small metadata operations on the job's file system, through Hadoop's FileSystem API.

They run on the driver and touch only marker files (pointers, commit marks),
never data, so they work the same on local disks, HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_text_atomic(spark: SparkSession, path: str, text: str, modified: int | None = None) -> None:
    """Replace a small text file so readers see the old or the new content, never a partial one.

    ``modified`` sets its modification time (in milliseconds) before it appears.
    """
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if modified is not None:
        fs.setTimes(tmp, int(modified), -1)
    if fs.exists(p):
        # Hadoop's rename does not overwrite; FileContext's does, atomically.
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            p.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
        )
        overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        fc.rename(tmp, p, _rename_opts(jvm, overwrite))
    else:
        fs.rename(tmp, p)


def _rename_opts(jvm, option):
    arr = jvm.java.lang.reflect.Array.newInstance(option.getClass(), 1)
    arr[0] = option
    return arr


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)
