"""Pipelines for penguin field measurements: ingestion, feature engineering and species classification."""
