"""Structured Streaming jobs over arriving collector files.

Every job reads Parquet files as they land in a folder, keeps its progress
(and any state) in a checkpoint folder, and writes through an exactly-once
sink, so a job can be stopped at any point and restarted from its checkpoint
without losing or repeating rows.  Jobs return the started StreamingQuery
objects; run them with ``available_now=True`` to process what has landed and
stop, or with a processing-time trigger to run continuously.
"""
