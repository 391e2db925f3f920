"""Structured Streaming runners that apply the flows micro-batch by micro-batch."""
