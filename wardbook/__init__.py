"""Wardbook: loading, validating and analysing hospital data with Apache Spark."""

__version__ = "0.1.0"
