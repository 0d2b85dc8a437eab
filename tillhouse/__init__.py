"""Tillhouse: a retail catalog and sales warehouse on PySpark."""

__version__ = "0.1.0"
