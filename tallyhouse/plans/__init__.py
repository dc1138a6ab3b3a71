"""Batch jobs that persist operator output, with logging and restart support."""
