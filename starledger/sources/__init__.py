"""Sources and sinks: input tables, message logs, keyed tables and scratch space."""
