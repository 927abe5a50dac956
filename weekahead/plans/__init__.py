"""Batch jobs that read from input paths and persist their results.

Each job writes only to fixed paths inside its output directory. Jobs are idempotent: a rerun gives
the same result, even after an interruption.
"""
