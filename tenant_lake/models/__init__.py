"""Models trained on viewing and spending history. Each uses only data from before its cutoff."""
