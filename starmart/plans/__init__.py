"""Batch jobs that order their reads and writes so that any job can be safely rerun."""
