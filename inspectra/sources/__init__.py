"""Readers, schemas and writers for inspection records and listing responses."""
