"""Batch and streaming analytics on police calls for service, built on PySpark."""

__version__ = "0.1.0"
