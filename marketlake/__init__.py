"""Marketplace analytics on Spark: from raw CSV files to a data lake, a warehouse, reports and models."""

__version__ = "0.1.0"
