"""Batch, graph, machine learning and streaming analytics on PySpark DataFrames."""

__version__ = "0.1.0"
