"""Structured Streaming over arriving deliveries."""
