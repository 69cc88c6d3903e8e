"""Readers and writers for input tables, landed JSON, CSV, databases and remote services."""
