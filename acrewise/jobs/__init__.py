"""Batch jobs that read input, apply operators, log a summary and write the result."""
