"""Spark jobs for tabular machine learning pipelines, from ingestion to drift monitoring."""

__version__ = "0.1.0"
