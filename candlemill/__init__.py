"""Spark pipelines to ingest, refine, publish and analyse daily market bars."""

__version__ = "0.1.0"
