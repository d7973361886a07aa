"""Layered data warehousing on Spark: transform raw text into typed, segmented and validated tables."""

__version__ = "0.1.0"
