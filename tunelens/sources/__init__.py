"""Readers and writers: Avro events, delimited text, CSV exports, stored tables and SQL views."""
