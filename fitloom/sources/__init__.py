"""Readers and writers for tables in any format, raw CSV exports and upserted tables."""
