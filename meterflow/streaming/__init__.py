"""Structured Streaming jobs over the sensor topics."""
