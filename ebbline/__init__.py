"""Ebbline: Spark jobs for churn, deposit and survival analytics on clickstream data."""

__version__ = "0.1.0"
