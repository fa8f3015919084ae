"""Data sources and sinks: feeds, topics, CSV files and result tables."""
