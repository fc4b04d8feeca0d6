"""Jobs over delivered CSV text and stored tables: lenient ingest, quarantine, type
inference, raw-table storage and entity-table export."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from aidlake.operators import drift, entities
from aidlake.plans.cleaning_jobs import load_clean
from aidlake.schema import ENTITY_TABLES, RAW_NAMES
from aidlake.session import ensure_checkpoint_dir, output_dir
from aidlake.sources import csv_lenient, tables
from aidlake.sources.registrations import read_registrations, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registration_csv").select("file_name", "line_no", "line")


def csv_ingest_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lenient.accepted_rows(csv_lenient.parse_lines(_lines(spark, data_dir)))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lenient.rejected_lines(csv_lenient.parse_lines(_lines(spark, data_dir)))


def csv_read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lenient.infer_types(_lines(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's accepted rows with the registrations, column by column.

    Files with a drifted column are stored as table ``files_to_review``.
    """
    root = output_dir(spark, "drift", data_dir)
    found = drift.delivery_drift(csv_ingest_lenient(spark, data_dir), read_registrations(spark, data_dir), RAW_NAMES)
    tables.store_table(found, root, "delivery_drift")
    stored = tables.read_stored(spark, root, "delivery_drift")
    tables.store_table(drift.files_to_review(stored), root, "files_to_review")
    return stored


def store_raw_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw registrations as a table in the shared folder and read it back."""
    root = output_dir(spark, "stored", data_dir)
    tables.store_table(read_registrations(spark, data_dir), root, "raw_registrations")
    return tables.read_stored(spark, root, "raw_registrations")


STORE_RAW_REGISTRATIONS_SQL = "SELECT * FROM registrations"


def export_entity_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four entity tables as headed CSV; one row per table with rows and bytes."""
    ensure_checkpoint_dir(spark)
    cleaned = load_clean(spark, data_dir).checkpoint(eager=True)
    root = output_dir(spark, "exports", data_dir)
    parts = entities.split_entities(cleaned, ENTITY_TABLES)
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        written = dict(zip(parts, pool.map(lambda kv: tables.export_csv(kv[1], root, kv[0]),
                                           parts.items())))
    report = [(name, rows, size) for name, (_, rows, size) in written.items()]
    return spark.createDataFrame(report, "table_name string, row_count bigint, file_bytes bigint")
