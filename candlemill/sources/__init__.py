"""Readers and writers: input tables, Parquet layers, the catalog and CSV exports."""
