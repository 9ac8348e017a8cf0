"""Structured Streaming jobs that ingest files as they arrive.

Each job processes the available data and stops, and the next run resumes from its checkpoint.
All batch handlers are idempotent when Spark replays a batch, so stopping at any point neither
loses nor duplicates data.
"""
