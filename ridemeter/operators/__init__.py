"""Reusable distributed operators that handle data skew."""
