"""A hashed maximum-entropy language model for scoring a corpus."""
