"""Structured Streaming jobs.

Each job stores its checkpoints and tables in its own directory. Restarting it with the same
directory resumes from the last checkpoint with exactly-once semantics. No job sets a watermark, so
late data is never dropped.
"""
