"""Readers and writers for files, tables, topics and databases."""
