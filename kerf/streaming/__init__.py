"""Structured Streaming: broker sources, replay-safe sinks and stream jobs."""
