"""Published tables that readers always see whole.

A table lives in a folder.  Each publish writes a complete new version to
``<root>/versions/<id>`` and then points ``<root>/_current`` at it with one
file-system rename, so a reader sees the previous version or the new one and
never a half-written one.  Older versions are left in place for readers that
are still using them.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the version ``root`` currently points at, or None before the first publish."""
    name = _read_text(spark, f"{root}/_current")
    return f"{root}/versions/{name}" if name else None


def publish(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current atomically."""
    spark = df.sparkSession
    name = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/versions/{name}")
    return make_current(spark, root, name)


def make_current(spark: SparkSession, root: str, name: str) -> str:
    """Point ``root`` at its version ``name`` with one rename; returns the version's folder."""
    staged = f"{root}/_current.{name}"
    _write_text(spark, staged, name)
    _, src, jvm = _fs(spark, staged)
    dst = jvm.org.apache.hadoop.fs.Path(f"{root}/_current")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(src, dst, overwrite)
    return f"{root}/versions/{name}"


def publish_parts(df: DataFrame, root: str, by: str) -> None:
    """Publish a version in which the rows of ``df`` replace the parts they belong to, one for each value of ``by``.

    Other parts are neither read nor written; the new version names their former folders.
    """
    spark = df.sparkSession
    name = uuid.uuid4().hex
    folder = f"{root}/parts/{name}"
    df.withColumn("part", F.col(by)).write.partitionBy("part").parquet(folder)
    fs, path, _ = _fs(spark, folder)
    written = {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory()}
    _write_text(spark, f"{root}/versions/{name}", json.dumps(current_parts(spark, root) | written))
    make_current(spark, root, name)


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part of the current version; empty before the first publish."""
    path = current_version(spark, root)
    return json.loads(_read_text(spark, path)) if path else {}


def read_parts(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a table that is published in parts."""
    return spark.read.parquet(*current_parts(spark, root).values())


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table at ``root``."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version at {root}")
    return spark.read.parquet(path)


def fingerprint(df: DataFrame) -> str:
    """A key of the files that ``df`` reads: their paths, lengths and times of change."""
    files = []
    for path in sorted(df.inputFiles()):
        fs, p, _ = _fs(df.sparkSession, path)
        status = fs.getFileStatus(p)
        files.append((path, status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(files).encode()).hexdigest()[:32]
