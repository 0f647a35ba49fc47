"""Structured Streaming jobs over the incident topic."""
