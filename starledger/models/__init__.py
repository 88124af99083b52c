"""Models trained on the catalogue and the poll history."""
