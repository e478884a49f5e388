"""End-to-end jobs: each reads stored tables and returns a DataFrame."""
