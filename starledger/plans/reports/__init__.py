"""Reports on the keyed table and the catalog."""
