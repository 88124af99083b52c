"""Data quality audits of the poll history, the message log and the keyed table."""
