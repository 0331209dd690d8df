"""Data sources and storage: source extracts, stored tables and demo data."""
