"""Batch jobs that read and write the storage layers. Every job is safe to rerun."""
