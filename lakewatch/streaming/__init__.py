"""Structured Streaming jobs with exactly-once sinks."""
