"""Durable working folders for iterative jobs.

Iterative jobs cut their lineage every round by writing the round's state as
a parquet table under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Files go through the Hadoop FileSystem API, so
the same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder that every "
            "executor and the driver can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root; nothing is created yet."""
    return f"{checkpoint_root(spark)}/linkgraph/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {target}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a progress manifest), replacing it atomically."""
    tmp = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
    fs, p = _fs_and_path(spark, tmp)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # Renaming over the old file leaves no moment without one.
    context = spark.sparkContext
    rename = getattr(context._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = context._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    _, final = _fs_and_path(spark, path)
    files = context._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), context._jsc.hadoopConfiguration()
    )
    files.rename(p, final, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)
