"""Forest cover jobs: ingestion, feature preparation and cover-type models."""
