"""Structured Streaming jobs that reuse the batch operators per micro-batch."""
