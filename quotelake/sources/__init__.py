"""Data sources and sinks: input tables, raw response files and lake tables."""
