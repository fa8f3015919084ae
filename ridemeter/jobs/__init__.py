"""Batch jobs that read and transform data, write their outputs and report results."""
