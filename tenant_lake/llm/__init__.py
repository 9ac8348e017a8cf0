"""Operators that turn a raw corpus into training data for language models.

Spark partitions, shuffles, joins and aggregates; within a task, NumPy processes Arrow batches of a
few megabytes. Task memory therefore scales with the longest document, not with the corpus size.

Operators that add columns overwrite input columns of the same name and pass all others through.
"""
