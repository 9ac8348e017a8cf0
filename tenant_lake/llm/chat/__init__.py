"""Convert conversations with typed content parts to and from training text with a loss mask."""
