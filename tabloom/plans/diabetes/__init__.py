"""Diabetes hospital encounters: cleaning, validation and readmission models."""
