"""Serving layer: the key-value store for window metrics and its lookup queries."""
