"""Dataset-agnostic DataFrame transformations. Column names and thresholds are passed as arguments."""
