"""Stored tables that are replaced whole, and headed CSV export.

A stored table is a folder of immutable versions plus a small version log. Storing
writes a new version completely, then appends one row to the log; readers take the
newest logged version. A reader therefore sees either the previous table or the new
one, never a mix or a partly written one, and a failed write leaves the previous
version current. Old versions are left in place for readers still using them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_LOG = "_versions"

# CSV dialect for export: double quotes, doubled inside quoted text, blanks kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def new_version() -> tuple[str, dt.datetime]:
    now = dt.datetime.now(dt.timezone.utc)
    return f"v{now.strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}", now


def commit_version(spark: SparkSession, root: str, name: str, version: str, now: dt.datetime) -> None:
    log = spark.createDataFrame(
        [(version, now)],
        T.StructType([T.StructField("version", T.StringType()),
                      T.StructField("committed_at", T.TimestampType())]))
    log.coalesce(1).write.mode("append").parquet(f"{root}/{name}/{VERSION_LOG}")


def store_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the new version of table ``name`` under ``root``; returns its path."""
    version, now = new_version()
    path = f"{root}/{name}/{version}"
    df.write.mode("errorifexists").parquet(path)
    commit_version(df.sparkSession, root, name, version, now)
    return path


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other failure to read is raised: taken for an empty table, it would lose what is stored.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of ``name``, or None if never stored."""
    log = read_if_stored(spark, f"{root}/{name}/{VERSION_LOG}")
    if log is None:
        return None
    row = log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
    return f"{root}/{name}/{row['version']}" if row else None


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a stored table."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has not been stored under {root}")
    return spark.read.parquet(path)


def folder_bytes(spark: SparkSession, path: str, glob: str = "*") -> int:
    """Total size of the files under ``path`` matching ``glob``, from the file listing."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                    .load(path).select("length"))
    return int(listing.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def export_csv(df: DataFrame, root: str, name: str) -> tuple[str, int, int]:
    """Write ``df`` as the new headed-CSV version of ``name`` under ``root``.

    Returns (path, data rows written, bytes written). The row count is observed while
    writing, so the table is not scanned twice; earlier exports stay until removed by
    their owner, and :func:`current_version` names the latest.
    """
    version, now = new_version()
    path = f"{root}/{name}/{version}"
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    commit_version(df.sparkSession, root, name, version, now)
    rows = int(obs.get["rows"])
    return path, rows, folder_bytes(df.sparkSession, path, "*.csv")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headed CSV written by :func:`export_csv` with declared types."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
