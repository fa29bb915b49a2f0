"""Batch jobs that update stored results incrementally."""
