"""Structured Streaming jobs.

None of these jobs sets a watermark. Messages can arrive days late and must still be counted, so
state cannot be evicted by age. It is stored in Parquet instead, using storage rather than memory.
State keyed by time is read only for the days that a batch touches. State keyed by repository is
scanned and filtered to the repositories in the batch.
"""
