"""Ingest, clean, profile and model factory sensor and shop-floor data on Apache Spark."""

__version__ = "0.1.0"
