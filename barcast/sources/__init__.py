"""Readers and writers for input tables, price files, job outputs and upsert tables."""
