"""Structured Streaming jobs and the per-key state they keep."""
