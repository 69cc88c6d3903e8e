"""Jobs that transform landed source data into raw tables, models and dashboard extracts."""
