"""Experiment tracking: logged training runs, their predictions and artifact lineage."""
