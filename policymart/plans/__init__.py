"""Batch jobs that read input and write tables. All are safe to rerun."""
