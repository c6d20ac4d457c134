"""Readers for log files, record files and the Parquet tables in a data folder."""
