"""Structured Streaming jobs that update tables incrementally.

Results match those of a batch job, even when rows arrive out of order or weeks late. Each job
commits micro-batches by batch ID, so it can resume after a restart without losing or
duplicating rows.
"""
