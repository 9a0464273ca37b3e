"""Readers for stored tables, landed payloads and the city seed list."""

from isotherm.sources.tables import WeatherTables, read_table, table_path

__all__ = ["WeatherTables", "read_table", "table_path"]
