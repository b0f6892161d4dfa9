"""Incremental loads of variant files as they arrive."""
