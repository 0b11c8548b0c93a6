"""Reporting, data quality checks, table storage and streaming for road-crash records on Apache Spark."""

__version__ = "0.1.0"
