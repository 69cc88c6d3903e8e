"""Data quality checks, profiling and audits for the raw tables and models."""
