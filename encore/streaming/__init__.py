"""Structured Streaming forms of the log jobs.

Each stream reads a folder of Parquet files in arrival order, checkpoints its
progress and state below a checkpoint folder, and writes its output so that a
replayed micro-batch neither loses nor duplicates rows.
"""
