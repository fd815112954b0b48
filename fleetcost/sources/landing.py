"""Integrity check of a landing area against a manifest of SHA-256 digests.

Files are hashed on the executors, each read in chunks, so no file passes
through the driver and memory does not grow with a file's size. Hidden names
(starting with '.' or '_') are checked like all others. The folder must be in a
store that Arrow's file systems open (local or mounted, HDFS, S3, GCS).
"""

from __future__ import annotations

import hashlib

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.functions.measures import strip_space


def _qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/") + "/"


CHUNK_BYTES = 8 << 20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, uri, size) of every file under ``folder``, whatever its name or size.

    Only the file system's listing is read.
    """
    prefix = _qualified(spark, folder)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(p):
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            path = st.getPath().toString()
            rel = path[len(prefix):] if path.startswith(prefix) else path
            rows.append((rel, st.getPath().toUri().toString(), int(st.getLen())))
    return spark.createDataFrame(rows, "file string, uri string, size long")


def file_sha256(uri: str) -> str:
    """Digest of one file, read in chunks through Arrow's file systems."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    store, path = FileSystem.from_uri(uri)
    digest = hashlib.sha256()
    with store.open_input_stream(path, compression=None) as f:
        while chunk := f.read(CHUNK_BYTES):
            digest.update(chunk)
    return digest.hexdigest()


def _with_digest(batches):
    for files in batches:
        yield files.assign(actual=[file_sha256(uri) for uri in files["uri"]])[["file", "size", "actual"]]


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, size, actual) for every file under ``folder``, hashed on the executors."""
    files = list_files(spark, folder).repartition(spark.sparkContext.defaultParallelism)
    return files.mapInPandas(_with_digest, "file string, size long, actual string")


def verify_checksums(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """One status per file named in the manifest or present in the folder.

    Statuses, first match wins: missing, unlisted, empty, mismatch, ok.
    Digests compare without regard to case or surrounding white space.
    """
    files = landed_files(spark, folder)
    m = manifest.select(F.col("file"), F.col("sha256").alias("expected"))
    j = m.join(files, "file", "full")
    status = (
        F.when(F.col("size").isNull(), F.lit("missing"))
        .when(F.col("expected").isNull(), F.lit("unlisted"))
        .when(F.col("size") == 0, F.lit("empty"))
        .when(F.lower(strip_space(F.col("expected"))) != F.col("actual"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select("file", "expected", "actual", status.alias("status"))


class LandingError(RuntimeError):
    """Landed files do not match their manifest."""


def require_sound(checks: DataFrame) -> None:
    """End in error unless every file's status is 'ok' and there is one."""
    bad = [f"{r['status']}: {r['n']}" for r in checks.groupBy("status").agg(F.count("*").alias("n")).collect() if r["status"] != "ok"]
    if bad or checks.isEmpty():
        raise LandingError(f"landed files are not sound ({', '.join(sorted(bad)) or 'none listed'})")
