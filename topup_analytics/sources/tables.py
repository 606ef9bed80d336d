"""Batch reads of the job's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table names inside a data folder.
TOPIC_LOG = "topup_log"
LOG_FILES = "topup_files"
PROVINCE_LINES = "province_lines"
OFFSET_STORE = "offset_store"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log topic as landed records: ``topic, partition, offset, arrival_ts, value``."""
    return read_table(spark, data_dir, TOPIC_LOG)


def archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived log lines as ``file_name, line``."""
    return read_table(spark, data_dir, LOG_FILES)


def province_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province dictionary file as ``line_no, line``."""
    return read_table(spark, data_dir, PROVINCE_LINES)


def offset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored consumer positions as ``group_id, field, next_offset``."""
    return read_table(spark, data_dir, OFFSET_STORE)
