"""Footfall: ingestion, reporting and analytics for web access logs, built on PySpark."""

__version__ = "0.1.0"
