"""Readers and writers: Parquet tables, CSV folders, catalog tables and views, JDBC."""
