"""Batch jobs. Each module defines transformations and jobs that apply them to a data directory."""
