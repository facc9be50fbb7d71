"""Readers and writers for input tables, lookup files, the raw zone, marts and scratch storage."""
