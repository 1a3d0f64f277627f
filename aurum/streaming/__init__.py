"""Structured Streaming jobs over the quote landing folder.

Quotes arrive as Parquet files in a landing folder, oldest first. Each job
keeps its progress and state in a checkpoint and writes its output so that a
micro-batch replayed after a failure replaces, rather than repeats, what it
wrote: either through Spark's file sink (exactly-once by its commit log) or
through folders keyed by micro-batch id (``epoch=N``) written with overwrite.
"""
