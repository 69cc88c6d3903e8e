"""County-level fitted indices, clustering and predictive models."""
