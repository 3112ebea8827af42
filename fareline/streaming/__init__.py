"""Structured Streaming jobs over the trip topic and the test-event stream."""
