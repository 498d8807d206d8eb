"""Structured Streaming jobs, built from the same operators as the batch jobs.

No job sets a watermark, so late data is never dropped. Each job stores its checkpoint and output
in one directory, and resumes from there with exactly-once semantics.
"""
