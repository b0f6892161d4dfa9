"""Readers: release files, stored tables, genome and position files."""
