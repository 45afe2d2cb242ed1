"""Structured Streaming versions of the incremental jobs.

Inputs land as Parquet files in a folder; every job reads new files only,
keeps its state in Spark's state store and checkpoint, and writes each
micro-batch through an idempotent sink (see :mod:`gridstats.streaming.sinks`).
"""
