"""Readers and writers: Parquet tables, landing files, JSON datasets, JDBC and the catalog."""
