"""Readers and writers: source tables, code lookups, output tables, files and databases."""
