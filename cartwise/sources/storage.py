"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, S3...).

They go through the JVM's Hadoop FileSystem, so marker files and existence
checks behave the same on a laptop and on a cluster's shared storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the paths' sizes and modification times (metadata only)."""
    h = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        h.update(path.encode())
        if fs.exists(p):
            st = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            h.update(f"{st.getLength()}:{st.getFileCount()}:{status.getModificationTime()}".encode())
    return h.hexdigest()[:12]
