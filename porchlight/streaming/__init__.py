"""Structured Streaming jobs that apply the batch operators to each micro-batch."""
