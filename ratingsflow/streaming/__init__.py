"""Structured Streaming jobs. Each maintains an output table with exactly-once semantics across restarts.

Each job has a matching ``read_...(spark, folder)`` function that any application can use to read its table.
"""
