"""Maintenance of the keyed table and the message log."""
