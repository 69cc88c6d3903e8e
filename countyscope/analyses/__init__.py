"""Analytical queries on the fact table: rankings, gradients, outliers and distributions."""
