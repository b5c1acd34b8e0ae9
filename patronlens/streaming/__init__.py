"""Structured Streaming implementations of cleaning, aggregation, basket assembly and scoring."""
