"""Schemas, readers and table storage layouts."""
