"""Readers and writers for input tables, CSV files, downloads and keyed tables with upserts."""
