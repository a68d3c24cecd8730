"""Readers: stored tables, CSV landing files and raw report lines."""
