"""Tillhouse: an e-commerce event warehouse built on PySpark."""

__version__ = "0.1.0"
