"""Analyses of the poll history, which retains the past states that the keyed table overwrites."""
