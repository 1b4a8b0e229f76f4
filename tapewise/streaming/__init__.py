"""Structured Streaming jobs. Each is built from a stream, its sinks and a checkpoint directory, and then started."""
