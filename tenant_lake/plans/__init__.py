"""Batch jobs that read from and write to a lake. Every job is safe to rerun."""
