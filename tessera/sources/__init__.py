"""Readers: named Parquet tables, raw text lines, delimited records, LIBSVM
lines, JSON lines and message-topic dumps (batch and streaming)."""
