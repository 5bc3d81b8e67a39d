"""Readers of landed tables and payloads, and the sinks jobs write to."""
