"""Parse raw text and uploads into typed trips, and handle rejected records."""
