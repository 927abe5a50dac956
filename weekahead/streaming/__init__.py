"""Structured Streaming jobs that incrementally update tables as files arrive.

Arbitrarily late rows must still be processed, so no watermarks are used. Writes are idempotent per
batch ID, so a job restarted with the same output directory neither loses nor duplicates rows.

By default a job processes all available files and returns its output table. If the ``pace`` trigger
config sets an interval, the job runs until it is stopped.
"""
