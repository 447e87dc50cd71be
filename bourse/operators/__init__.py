"""Batch jobs over bars, headlines, splits and reference data."""
