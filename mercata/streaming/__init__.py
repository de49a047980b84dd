"""Structured Streaming jobs over the orders and reviews tables."""
