"""Readers for the observation, prediction, request and report tables."""

from sylva.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
