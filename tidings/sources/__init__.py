"""Readers and writers: tables, topics (Kafka envelope), CSV exports and bulk-index files."""
