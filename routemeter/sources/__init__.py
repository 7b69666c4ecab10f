"""Readers and writers of the tables the job works on."""

from routemeter.sources.tables import TABLE_NAMES, Tables, load_tables

__all__ = ["TABLE_NAMES", "Tables", "load_tables"]
