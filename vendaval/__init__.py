"""Vendaval: a sales warehouse, data-quality and profiling engine on PySpark."""

__version__ = "0.1.0"
