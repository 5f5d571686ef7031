"""Read the delivered Parquet tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


SPREAD = "tunestar.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out over the number of partitions that the session asks for.

    Off unless ``tunestar.scan.partitions`` is set. It helps with small deliveries
    that are a single Parquet row group, which one core would read and parse alone.
    """
    partitions = df.sparkSession.conf.get(SPREAD, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, name)))


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity log, one row per event, JSON key names and raw types."""
    return read_table(spark, data_dir, "listen_events")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song records, one row per song file."""
    return read_table(spark, data_dir, "song_catalog")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines (file_path, line) of daily log files."""
    return read_table(spark, data_dir, "log_lines")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files (file_path, body)."""
    return read_table(spark, data_dir, "song_files")


def json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event path manifest (position, path)."""
    return read_table(spark, data_dir, "json_paths")
