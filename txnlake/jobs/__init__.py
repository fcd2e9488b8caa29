"""Batch jobs that read or modify a lake or a topic."""
