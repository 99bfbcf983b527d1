"""Structured Streaming jobs that keep result tables up to date and resume after a restart."""
