"""Storage for results: the shared workspace, atomically replaced tables and the catalog."""
