"""Customer lifetime-value analytics on Apache Spark: window loads, LTV history, checks and publication."""

__version__ = "0.1.0"
