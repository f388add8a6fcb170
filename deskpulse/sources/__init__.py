"""Typed readers for the help-desk tables and writers for report exports."""

from deskpulse.sources.tables import DeskTables, read_table, load_tables, typed_users

__all__ = ["DeskTables", "read_table", "load_tables", "typed_users"]
