"""Retail analytics on PySpark: CSV imports, marts, web reports, streaming jobs and models."""

__version__ = "0.1.0"
