"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source lists a folder or a glob; a table stored as a
    single file is turned into a one-match glob so it can be tailed too.
    """
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"
