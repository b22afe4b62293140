"""Readers and writers for Parquet, CSV, ZIP archives, snapshots, logs and streaming sink tables."""
