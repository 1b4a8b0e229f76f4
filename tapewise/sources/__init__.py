"""Data sources and sinks: recorded tables, topics and streaming output directories."""
