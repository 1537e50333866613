"""Structured Streaming jobs that incrementally process new table files.

Each job processes the available data and returns its cumulative result. When called again with the
same `output` location, it resumes from its checkpoint with exactly-once semantics. No job sets a
watermark, so late data is never dropped.

Each micro-batch writes only the keys it affects. A job's companion `read_...` function merges the
batches into one row per key; it needs only the output location and works while the job is running.
"""
