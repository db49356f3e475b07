"""Structured Streaming jobs that incrementally update warehouse tables.

Each job is a `StreamJob`, which can run continuously or process all available data and stop. In both modes it
resumes from its checkpoint with exactly-once semantics.
"""
