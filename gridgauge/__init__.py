"""Spark jobs for plant energy readings and container resource metrics."""

__version__ = "0.1.0"
