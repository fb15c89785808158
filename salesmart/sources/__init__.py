"""Readers and writers: explicit schemas, parquet scans, rate files, sinks."""
