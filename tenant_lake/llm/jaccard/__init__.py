"""Exact Jaccard similarity self-join on word n-grams using PartEnum signatures."""
