"""Readers and writers: the intake manifest and rows, CSV exports, scoring
requests and the Parquet sinks the jobs write to."""
