"""Lightweight fare, duration and demand models, fitted with Spark aggregations."""
