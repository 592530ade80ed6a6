"""Structured Streaming jobs over arriving transaction lines."""
