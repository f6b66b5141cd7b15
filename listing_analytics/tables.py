"""Path-addressed Parquet tables.

A table is a folder written by one Spark job. Spark marks a finished write
with a ``_SUCCESS`` file, so a folder without it is a write that stopped part
way; rerunning the job replaces it rather than failing or appending to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class TableExistsError(RuntimeError):
    """Raised when a load would replace a finished table without ``overwrite``."""


class TableMissingError(RuntimeError):
    """Raised when a job needs a table that has not been loaded."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The whole path with its file system, as Spark writes paths of files."""
    fs, p = _fs_path(spark, path.rstrip("/"))
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished table."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def check_writable(spark: SparkSession, paths: Sequence[str], mode: str) -> None:
    """Fail before any write if one of ``paths`` is a finished table and mode forbids replacing it."""
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}; use 'errorifexists' or 'overwrite'")
    if mode == "errorifexists":
        done = [p for p in paths if table_exists(spark, p)]
        if done:
            raise TableExistsError(f"table already exists: {', '.join(done)}; pass mode='overwrite'")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    ``errorifexists`` refuses a finished table; an unfinished folder left by a
    stopped run is replaced, so a rerun converges to the same table.
    """
    spark = df.sparkSession
    check_writable(spark, [path], mode)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    if not table_exists(spark, path):
        raise TableMissingError(f"no finished table at {path}")
    return spark.read.parquet(path)


# Versions: tables that change together lie in a folder ``v<N>`` beside the
# plain ones. A version counts once its marker is there, and the greatest is
# current. Older versions stay for readers that still use them.

COMMITTED = "_COMMITTED"


def _greatest_version(spark: SparkSession, tables_dir: str) -> int:
    fs, p = _fs_path(spark, tables_dir)
    if not fs.exists(p):
        return 0
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    numbers = sorted((int(n[1:]) for n in names if n[0] == "v" and n[1:].isdigit()), reverse=True)
    return next((n for n in numbers if path_exists(spark, f"{tables_dir}/v{n}/{COMMITTED}")), 0)


def next_version(spark: SparkSession, tables_dir: str) -> str:
    """The folder for the next version; what a stopped run left there may be overwritten."""
    return f"{tables_dir}/v{_greatest_version(spark, tables_dir) + 1}"


def commit_version(spark: SparkSession, version_dir: str) -> None:
    """Makes all tables of a version current at once."""
    fs, marker = _fs_path(spark, f"{version_dir}/{COMMITTED}")
    fs.create(marker, True).close()


def current_dir(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the current version, or ``tables_dir`` itself if there is none."""
    version = _greatest_version(spark, tables_dir)
    return f"{tables_dir}/v{version}" if version else tables_dir
