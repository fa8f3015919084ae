"""Event-time trip analytics on Spark: ingest, windowed metrics, serving and monitoring."""

__version__ = "0.1.0"
