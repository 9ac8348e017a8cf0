"""Data sources and sinks: input tables, remote services and lake tables."""
