"""Measure incremental sales from search ads and digital channels with Apache Spark."""

__version__ = "0.1.0"
