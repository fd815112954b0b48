"""Raw CSV to Bronze Parquet.

The raw trace is headerless CSV read strictly by position with the fixed
schema: an empty field is NULL, a doubled quote inside a quoted field is a
literal quote, and a malformed row (too few or too many fields, text in a
DOUBLE column) fails the run. Each table is written unchanged as zstd
Parquet. One stage per table and one task per file split; no shuffle.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.sources.schemas import TRACE_SCHEMAS, TRACE_TABLES
from fleetcost.sources.tables import table_path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def read_trace_csv(spark: SparkSession, table: str, path: str, multi_line: bool = False) -> DataFrame:
    """Typed, strict (FAILFAST) read of one headerless trace CSV.

    Strictness only bites on columns that are parsed: an action that reads
    every column (such as :func:`write_bronze`) fails on a bad row, while a
    narrow projection may not look at it.

    ``multi_line`` accepts line breaks inside quoted text. Each file is then
    read by one task, so it is off unless the files need it.
    """
    return (
        spark.read.schema(TRACE_SCHEMAS[table])
        .option("header", "false").option("nullValue", "").option("emptyValue", "")
        .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
        .option("enforceSchema", "true").option("multiLine", multi_line)
        .csv(path)
    )


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether quoted text in a CSV goes on over a line break: its first line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


class MalformedRowError(ValueError):
    """A raw row did not match the table's fixed schema."""


def write_bronze(df: DataFrame, path: str) -> None:
    """Write all rows and columns unchanged as zstd Parquet.

    Writing reads every column, so one pass both validates and converts; a
    malformed row aborts the job before it commits (no ``_SUCCESS``) and is
    reported as :class:`MalformedRowError`.
    """
    try:
        write_parquet(df, path, mode="overwrite")
    except Exception as e:  # Spark wraps the parser failure in a job failure.
        text = str(e)
        if "MALFORMED" in text.upper() or "FAILFAST" in text.upper():
            raise MalformedRowError(f"malformed row in {path}: {text.splitlines()[0]}") from e
        raise


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def path_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of the data files under a folder.

    Names starting with '_' or '.' (commit markers, checksum side files)
    are not data and are not counted.
    """
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isFile():
        return int(fs.getFileStatus(p).getLen())
    total = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            total += int(st.getLen())
    return total


def csv_name(table: str) -> str:
    return f"{table}.csv"


def ingest_tables(spark: SparkSession, raw_dir: str, bronze_dir: str, force: bool = False,
                  tables=TRACE_TABLES, parallel: int = 4, multi_line: bool | None = False) -> list[str]:
    """Convert each raw CSV to a Bronze table; returns the tables written.

    A missing source is an error even when its output exists (all sources
    are checked before anything is written). A complete output (one with a
    ``_SUCCESS`` marker) is skipped unless ``force``. Tables are independent,
    so up to ``parallel`` conversions run as concurrent Spark jobs sharing
    the executors; a small table never waits behind a large one. With
    ``multi_line`` None, only tables that need it are read with line breaks
    inside quoted text (see :func:`read_trace_csv`).
    """
    todo = []
    for table in tables:
        src = os.path.join(raw_dir, csv_name(table))
        if not path_exists(spark, src):
            raise FileNotFoundError(f"missing source file {src}")
        dst = table_path(bronze_dir, table)
        if force or not path_exists(spark, os.path.join(dst, "_SUCCESS")):
            todo.append((table, src, dst))

    def convert(table: str, src: str, dst: str) -> None:
        breaks = has_quoted_breaks(spark, src) if multi_line is None else multi_line
        write_bronze(read_trace_csv(spark, table, src, breaks), dst)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(convert, *one) for one in todo]
        for f in futures:
            f.result()
    return [t for t, _, _ in todo]


def bronze_stats(spark: SparkSession, raw_dir: str, bronze_dir: str, tables=TRACE_TABLES) -> DataFrame:
    """Rows read back and sizes per table (MB = 10^6 bytes)."""
    rows = []
    for table in tables:
        csv_mb = path_bytes(spark, os.path.join(raw_dir, csv_name(table))) / 1e6
        pq_mb = path_bytes(spark, table_path(bronze_dir, table)) / 1e6
        rows.append((table, csv_mb, pq_mb))
    sizes = spark.createDataFrame(rows, "table string, csv_mb double, parquet_mb double")
    counts = reduce_union([
        spark.read.parquet(table_path(bronze_dir, t)).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
        for t in tables
    ])
    return sizes.join(counts, "table").select(
        "table", "rows", "csv_mb", "parquet_mb",
        F.when(F.col("csv_mb") == 0, F.lit(0.0)).otherwise(F.col("parquet_mb") / F.col("csv_mb")).alias("ratio"),
    )


def reduce_union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_trace_to_bronze(spark: SparkSession, raw_dir: str, bronze_dir: str, force: bool = False) -> DataFrame:
    """Convert the seven raw trace files and report rows and sizes."""
    ingest_tables(spark, raw_dir, bronze_dir, force=force)
    return bronze_stats(spark, raw_dir, bronze_dir)
