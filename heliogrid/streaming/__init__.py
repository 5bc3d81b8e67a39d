"""Structured Streaming jobs over the telemetry topic."""
