"""Byte-level BPE that looks up frequent words in a transducer and falls back to merges for the rest."""
