"""Readers and writers for input tables, CSV directories and result tables."""
