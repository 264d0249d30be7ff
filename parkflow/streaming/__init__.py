"""Structured Streaming jobs: the order sync and change-event reactions as streams."""
