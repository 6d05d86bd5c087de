"""Structured Streaming jobs over the late-delivery feed."""
