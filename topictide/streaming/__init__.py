"""Structured Streaming jobs. All can be stopped at any point and restarted."""
