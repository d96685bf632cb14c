"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Spark's checkpoint tracks the files in each micro-batch, and every table commits a batch ID only
once. Together these give exactly-once processing across restarts. No job uses a watermark, so
late-arriving rows are always processed.
"""
