"""Incremental jobs built on Structured Streaming.

Each job takes streaming DataFrames and a folder for its checkpoint and output. A call processes all available data and
stops. The next call with the same folder resumes from the checkpoint with exactly-once semantics, even after a crash.
"""
