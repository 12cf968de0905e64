"""Structured Streaming jobs over the event topic and the call log."""
