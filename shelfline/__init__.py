"""Spark pipelines that build a product warehouse from captured marketplace responses."""

__version__ = "0.1.0"
